"""churnwise: customer churn and retention analytics on Apache Spark.

Raw CRM extract deliveries are landed into an audited Bronze table, reduced to a
current customer snapshot, cleaned into Silver entities, enriched with engineered
features, modelled with class-weighted gradient-boosted trees and served as Gold
churn scores, retention lists, dashboard aggregates and CSV exports.

Every step is a DataFrame transformation that Spark plans and distributes; only
small aggregates (a median, a class count, a few metrics) ever reach the driver.
"""

__version__ = "0.1.0"
