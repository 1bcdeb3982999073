"""Data-quality gating and OEE analytics for test-floor tables, written for Spark.

Sub-packages:

* ``functions``  - column expressions (ratios, rounding, bands, parsers, exact means);
* ``sources``    - reading the floor tables and landed CSV rows;
* ``operators``  - DataFrame transforms: validation, labelling, metrics, KPIs, trends;
* ``plans``      - multi-step batch jobs that write tables (full run, history, loads);
* ``streaming``  - Structured Streaming versions of the live monitors;
* ``jobs``       - one function per named job, taking ``(spark, tables_dir)``.
"""
