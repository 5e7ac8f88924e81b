"""Ready-made jobs: each reads a folder of ERP tables and returns one result DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional run parameters
(:class:`salesplan.config.PlanningRun`), so it can be scheduled as is or
called from a notebook.  The jobs only wire tables to the operators in
``sources``, ``operators`` and ``plans``; the work itself lives there.
"""
