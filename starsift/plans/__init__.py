"""Jobs and reports, composed from the operators and models.

Functions that take `data_dir` read the tables defined in `starsift.sources.tables` from that
directory and return a DataFrame. Any persisted results are written to `output`, which defaults to
a new directory under `spark.checkpoint.dir`. Release stages are also available as jobs that take
explicit paths, such as `run_ingest`.

Modules named `..._sql` compute the same results in DuckDB SQL for independent validation.
"""
