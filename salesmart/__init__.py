"""salesmart: a PySpark sales warehouse.

Turns flat sales transaction files and a rep roster into validated
dimension tables, year-partitioned sales and monthly product and quarterly
rep fact tables, and answers revenue reports from them.
"""

__version__ = "0.1.0"
