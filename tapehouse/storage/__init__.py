"""Storage layer: plain partitioned Parquet tables maintained by the jobs, and their exports."""
