"""reportloom: turns landed multi-table CSV imaging reports into reconciled, upload-ready tables on Spark."""
