"""Jobs that read a folder of marketplace tables and run a report over it.

Every public function here takes ``(spark, folder)`` and returns a DataFrame.
"""
