"""Writers: Parquet tables with append and staged replace, Avro snapshots, JSON Lines."""
