"""jobscope: job-market analytics on Apache Spark.

Loads raw job-posting and company files (CSV and JSON), cleans them into
typed tables, and computes reports over them.  Every transformation is a
DataFrame -> DataFrame function built from native Spark expressions, so the
same code runs on a laptop session or a large cluster.

Layout:
    sources/    readers for raw CSV and JSON files, and the table store
    functions/  column rules shared by every job (integer rule, epochs, JSON text)
    operators/  reusable building blocks (cleaning, skew-aware joins, ranking and
                exact medians, text normal forms and shingles, graph components,
                parallelism for small inputs)
    plans/      the reports, sketches, learned models and the full refresh
    streaming/  incremental and streaming variants of the loads and reports
    datasets.py the eight dataset specs
    settings.py session settings recommended for large runs
    jobs.py     one runnable function per job, taking (spark, input_folder)
"""

__version__ = "0.1.0"
