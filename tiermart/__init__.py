"""tiermart: a Spark-native medallion warehouse for CRM and ERP retail feeds.

Raw customer, product and order-line extracts are loaded as typed bronze
tables, cleansed into silver tables, published as a star schema (gold) and
guarded by data-quality gates. Reports run over the star schema. Every step
is a DataFrame plan, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
