"""Jobs and reports: each public function of the form ``f(spark, folder, **params)``
reads the stored tables of ``folder`` and returns the job's result as a DataFrame."""
