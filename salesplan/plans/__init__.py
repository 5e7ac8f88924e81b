"""Target-planning steps: plan groups, daily targets, seller rosters, company splits and the whole run.

Every step works on all selected plans at once, with ``plan_id`` as a column,
and reads revenue from the base aggregate
(:func:`salesplan.sources.fact.daily_leaf_sales`) joined to the small
``(plan_id, leaf_id) -> group_id`` mapping after aggregation, so many plans
multiply only aggregated rows, never raw lines.
"""
