"""The layered pipeline from landing tables to engineered features, as lazy DataFrames.

``ChurnPipeline`` names every intermediate result once. Each property is a
DataFrame plan; with ``materialize=True`` the results that many queries share
(customers, the engineered table, current scores) are stored as Parquet in the
shared checkpoint folder the first time they are used, so later queries read the
columns that they need instead of recomputing them. Bronze is always stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import CSV_COLUMNS
from ..operators import bronze as bronze_ops
from ..operators import features as feature_ops
from ..operators import history
from ..operators import scores as score_ops
from ..operators import silver as silver_ops
from ..operators import snapshot as snapshot_ops
from ..operators.joins import broadcast_if_bounded, text_table_bound
from ..session import run_folder, stored
from ..sources import landing
from ..sources.tables import TableStore

DEFAULT_MODEL = "gbt_tuned"


class ChurnPipeline:
    def __init__(self, spark: SparkSession, landing_folder: str, materialize: bool = False):
        self.spark = spark
        self.landing_folder = landing_folder
        self.materialize = materialize

    @classmethod
    def from_frames(cls, spark: SparkSession, files: DataFrame, lines: DataFrame,
                    materialize: bool = False) -> "ChurnPipeline":
        """A pipeline over deliveries and lines that are already DataFrames."""
        pipe = cls(spark, "", materialize)
        pipe.__dict__["files"] = files
        pipe.__dict__["lines"] = lines
        return pipe

    def until(self, time: Column) -> "ChurnPipeline":
        """A pipeline over what had landed, and the scores that had been made, before ``time``."""
        files = self.files.where(F.col("landed_at") < time)
        lines = self.lines.join(broadcast_if_bounded(files.select("file_id"), self.files_bound), "file_id", "left_semi")
        pipe = ChurnPipeline.from_frames(self.spark, files, lines, self.materialize)
        pipe.__dict__["scores_raw"] = self.scores_raw.where(F.col("scored_at") < time)
        return pipe

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        return stored(df, "layer")

    # landing tables
    @cached_property
    def files(self) -> DataFrame:
        return landing.extract_files(self.spark, self.landing_folder)

    @cached_property
    def lines(self) -> DataFrame:
        return landing.extract_lines(self.spark, self.landing_folder)

    @cached_property
    def scores_raw(self) -> DataFrame:
        return landing.churn_scores(self.spark, self.landing_folder)

    @cached_property
    def applicants(self) -> DataFrame:
        return landing.new_applicants(self.spark, self.landing_folder)

    @cached_property
    def files_bound(self) -> int | None:
        """Row bound of every per-delivery side table, or None when it may be too large to broadcast."""
        return text_table_bound(self.files, ["file_name"])

    # Bronze
    @cached_property
    def manifest(self) -> DataFrame:
        return self._keep(bronze_ops.load_manifest(self.files, self.lines))

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_ops.bronze_rows(self.files, self.lines, self.manifest, self.files_bound)

    @cached_property
    def unnumbered(self) -> DataFrame:
        """Bronze with line numbers as row numbers, read without a sort."""
        return bronze_ops.unnumbered_rows(self.lines, self.manifest, self.files_bound)

    # snapshot and Silver
    @cached_property
    def snapshot(self) -> DataFrame:
        """Each customer's newest Bronze row; the Bronze table itself is not needed for it."""
        return snapshot_ops.with_row_ids(self.keyed_customers, self.lines, self.manifest, self.files_bound)

    @cached_property
    def keyed_customers(self) -> DataFrame:
        """The snapshot with line numbers as row numbers and the customer key as ``_key``, bucketed by it once stored."""
        newest = snapshot_ops.newest_lines(self.lines, self.manifest, self.files_bound)
        rows = bronze_ops.unnumbered_rows(newest, self.manifest, self.files_bound)
        found = snapshot_ops.latest_per_customer(
            snapshot_ops.with_extracted_at(rows, self.manifest, self.files_bound), keep=["_key"])
        if not self.materialize:
            return found
        # as many buckets as the aggregate has partitions: its rows are written where they are
        layers = TableStore(self.spark, run_folder(self.spark, "customers"))
        layers.save_bucketed("customers", found, "_key", int(self.spark.conf.get("spark.sql.shuffle.partitions")), placed=True)
        return layers.read_bucketed("customers")

    @cached_property
    def customers(self) -> DataFrame:
        """The snapshot with line numbers as row numbers, for all that is built from its other columns."""
        return self.keyed_customers.drop("_key")

    def records_with(self, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
        """One record per customer and extraction time, with these columns of the extract."""
        return history.customer_records(snapshot_ops.with_extracted_at(self.unnumbered, self.manifest, self.files_bound), columns)

    @cached_property
    def records(self) -> DataFrame:
        return self._keep(self.records_with())

    @cached_property
    def median_total(self) -> float | None:
        row = silver_ops.total_charges_median(self.customers).first()
        return None if row is None else row["median_total"]

    @cached_property
    def silver_cleaned(self) -> DataFrame:
        # the customer key is the cleaned ID; under that name the stored buckets let the
        # four projections join back without a shuffle
        cleaned = silver_ops.clean_snapshot(self.keyed_customers, self.median_total, ("_key",))
        return cleaned.withColumn("customerID", F.col("_key")).drop("_key")

    @cached_property
    def silver_entities(self) -> dict[str, DataFrame]:
        return silver_ops.split_entities(self.silver_cleaned)

    @cached_property
    def silver(self) -> DataFrame:
        e = self.silver_entities
        return silver_ops.join_entities(
            e["silver_customer_profile"], e["silver_account_billing"],
            e["silver_service_subscription"], e["silver_churn_label"])

    @cached_property
    def engineered(self) -> DataFrame:
        return self._keep(feature_ops.engineer_features(self.silver))

    # scores
    @cached_property
    def current_scores(self) -> DataFrame:
        return self._keep(score_ops.current_scores(self.scores_raw))

    @cached_property
    def scored_bands(self) -> DataFrame:
        return score_ops.with_risk_bands(self.current_scores)

    def scored_features(self, model: str = DEFAULT_MODEL) -> DataFrame:
        return score_ops.scores_with_features(self.engineered, self.scored_bands, model)

    def filtered(self, bands=None, contracts=None, model: str = DEFAULT_MODEL) -> DataFrame:
        from ..operators import dashboard
        return dashboard.filter_segments(self.scored_features(model), bands, contracts)

    def labelled_scores(self) -> DataFrame:
        """Current scores of every model with the cleaned churn label; incomplete pairs dropped."""
        labels = self.silver_entities["silver_churn_label"]
        pairs = self.current_scores.join(labels, "customerID")
        return pairs.where(F.col("Churn").isNotNull() & F.col("churn_probability").isNotNull())
