"""The programme's data pipelines, one package per domain.

Each package has the same structure:

- topic modules implement the business rules as DataFrame transformations;
- ``jobs`` runs them and publishes the results to an output directory;
- ``queries`` has one ``(spark, data_dir)`` function per report over the stored tables;
- ``steps`` has the same for intermediate steps of the main jobs, to trace how a result was derived;
- ``sql/`` holds DuckDB SQL reference implementations that the tests compare against.
"""
