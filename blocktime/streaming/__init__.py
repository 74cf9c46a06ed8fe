"""Structured Streaming jobs that incrementally update tables and reports as files arrive.

Records can arrive weeks late and must still be counted, so no job drops data based on a watermark. State that is
bounded by airports, carriers and dates is kept in Spark's state store. State that grows with the record count
is kept in Parquet tables partitioned by month, and each micro-batch reads only the affected partitions.
Each job stores its checkpoint in its output directory and resumes from it on restart.
"""
