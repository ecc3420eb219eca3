"""demandcast: weekly retail demand forecasting on Spark DataFrames.

From sale records, goods traffic, promotions and the goods catalogue the
library types and subsets the raw inputs, profiles sales by week and month,
builds 104 features per SKU over trailing windows of several calendar
anchors, fits one least-squares model per forecast week, backtests the
models and produces five-week unit forecasts with an outlier cap and a
same-weeks-last-year baseline.

Layout:

* ``sources``   declared schemas, table readers and sinks
* ``functions`` column expressions: day keys, price text, safe ratios
* ``operators`` DataFrame-to-DataFrame building blocks
* ``plans``     jobs that read tables from a folder and run one task end to end
* ``streaming`` Structured Streaming ingestion of sales and traffic
"""

__version__ = "0.1.0"
