"""The jobs: each module holds DataFrame functions and ``<name>_job(spark, folder)`` entry points."""
