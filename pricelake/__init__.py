"""pricelake: a Spark-native lake for daily stock bars.

It turns landed vendor deliveries (quotes, symbol profiles, watchlists) into
clean bars, technical indicators, a class-weighted logistic model with
sector-diversified daily picks, a walk-forward evaluation, data-quality
reports and the report tables behind a dashboard, all as DataFrame plans.

Subpackages:

* ``sources``   - declared-schema readers of landed tables, snapshot lake I/O,
                  catalog registration.
* ``functions`` - column expressions (symbol cleaning, NaN handling, safe
                  ratios, full-window rolling statistics, trading dates).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - runnable jobs taking ``(spark, root)`` where ``root`` is the
                  folder of landed tables; the daily stages live here too.
* ``streaming`` - Structured Streaming versions of the bar and profile merges
                  and the incremental indicator table.
"""

__version__ = "0.1.0"
