"""PySpark analytics jobs for a shared-expense app.

Exported documents are landed as JSON, loaded into string-typed bronze tables, cleaned into typed
silver tables, validated against data quality rules, and aggregated into gold tables for dashboards.
"""

__version__ = "0.1.0"
