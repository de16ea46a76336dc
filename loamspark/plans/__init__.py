"""Jobs: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<table>.parquet``.  Functions that
publish tables also take ``out_dir``; without it they write to a fresh run
folder under the session's shared output location.
"""
