"""End-to-end jobs. Each public job takes ``(spark, base_dir, **params)``, reads the
source tables below ``base_dir`` and returns a DataFrame; the reference SQL
constants beside them state the same result for DuckDB over the same tables."""
