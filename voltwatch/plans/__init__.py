"""Complete jobs over a folder of tables.

Every public function takes ``(spark, tables_dir, **options)`` and returns
the job's result as a lazy DataFrame; nothing is collected.
"""
