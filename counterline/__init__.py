"""counterline: retail sales and inventory analytics on Spark.

The package turns the tables of a hardware store's point of sale (products,
customers, sales, sale lines, carts and the raw submissions that change them)
into reports, audits and bulk change jobs expressed as Spark DataFrame plans.

Layout:

* ``sources``   - table schemas, typed readers, de-duplication of redelivered
                  input rows, CSV/JSON/Parquet writers.
* ``functions`` - column expressions shared by the operators (money rounding,
                  labels, validation rules, gap-free numbering).
* ``operators`` - pure ``DataFrame -> DataFrame`` building blocks grouped by
                  business area.
* ``plans``     - runnable jobs: load the tables under a path, run the
                  operators, write the files a job promises, return rows.
* ``streaming`` - Structured Streaming versions of the jobs that must stay
                  current as sales, lines and cart actions arrive.
"""

from counterline.session import build_session, output_root

__all__ = ["build_session", "output_root"]
