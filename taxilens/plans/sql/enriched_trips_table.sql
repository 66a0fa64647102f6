SELECT * FROM enriched_table
