"""Transform raw CRM and ERP extracts into a validated, query-ready star schema on Spark."""
