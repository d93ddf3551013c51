"""Jobs over the three stores, each a function of ``(spark, table_dir)``.

``table_dir`` is a folder holding ``tick_messages.parquet``,
``price_history.parquet`` and ``price_documents.parquet``. Every job reads
whole tables and returns a DataFrame; no data rows are collected to the driver.
"""
