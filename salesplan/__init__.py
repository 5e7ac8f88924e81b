"""Sales-target planning and master-data upkeep as composable Spark DataFrame jobs.

The package rolls net invoice revenue up a product hierarchy, turns last
year's sales into monthly, daily, seller and company targets, reports
attainment against tiered goals, and applies the partner change rules
(balance guard, audit trail, cascading deletes, derived flags) to change
feeds in batch or as a stream.

Layout:

* ``sources``   - declared schemas, table readers and the conformed sales fact
* ``functions`` - column expressions: money, shares, growth, calendar rules
* ``operators`` - hierarchy, partner rules, sessions, checks and reports
* ``plans``     - the target-planning steps and the whole planning run
* ``streaming`` - Structured Streaming versions of the fact and partner rules
* ``jobs``      - ready-made jobs that read a folder of tables and return a result
"""

from salesplan.config import PlanningRun, SiteRules

__all__ = ["PlanningRun", "SiteRules"]
