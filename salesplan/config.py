"""Site rules and run parameters.

``SiteRules`` holds the constants of the ERP installation (which operation
code is a sale, the default growth, excluded sellers, ...).  ``PlanningRun``
holds the parameters of one planning cycle; its defaults describe the cycle
that prepares the June 2025 targets on 2025-06-10.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal


@dataclass(frozen=True)
class SiteRules:
    # Operation codes that count as a sale, and the e-invoice status "authorised".
    sale_op_codes: tuple[int, ...] = (3200,)
    authorised_status: str = "A"
    # flow_sign of an outgoing (sales) operation version.
    outgoing_flow_sign: int = -1
    # Growth applied when a plan row has none, and the fixed growth of daily targets.
    default_growth_pct: Decimal = Decimal(10)
    daily_growth_pct: Decimal = Decimal(10)
    # How far up the product hierarchy a plan group is looked for.
    max_hops: int = 5
    # Sellers never added to a roster by user group: "no seller" and the house seller.
    excluded_sellers: tuple[int, ...] = (0, 76)
    # Partner and user ids that may never be deleted (the administrator rows).
    protected_ids: tuple[int, ...] = (0,)
    # Group ids that never get a zero row in the product-group share report.
    share_excluded_groups: tuple[int, ...] = (0, 60000000)
    # Parent-id text prefixes of special-purpose trees left out of the zero rows.
    share_excluded_parent_prefixes: tuple[str, ...] = (
        "50", "90", "91", "92", "93", "94", "95", "96", "97", "98",
    )
    # Declared byte limit of a seller's portfolio note.
    portfolio_note_bytes: int = 100


@dataclass(frozen=True)
class PlanningRun:
    """Parameters of one planning cycle.

    ``as_of`` replaces the clock: last year's month (PY) and last month (PM)
    are taken relative to it.  ``plan_month`` selects the plans the run works
    on by their effective date.
    """

    as_of: date = date(2025, 6, 10)
    plan_month: date = date(2025, 6, 1)
    # Plan copied from and onto when plan groups are copied.
    source_plan_id: int | None = 49
    dest_plan_id: int | None = 73
    user_id: int = 0
    # Roster rebuilds: by a manager's team, or by a user group.
    manager_id: int | None = 1
    user_group_id: int | None = 2
    calling_user_id: int = 1
    # Caller's range for the company split.
    company_start: date = date(2025, 5, 1)
    company_end: date = date(2025, 5, 31)
    # Days on which a company is closed beside weekends; None stands for all companies.
    holidays: tuple[tuple[date, int | None], ...] = (
        (date(2025, 6, 19), None), (date(2025, 6, 20), 2), (date(2025, 6, 30), 1),
    )
    # Range in which the tier attainment is measured.
    tier_start: date = date(2025, 6, 1)
    tier_end: date = date(2025, 6, 30)
    # Month whose plans the attainment reports look at.
    review_month: date = date(2025, 5, 1)
    # Clock of the session housekeeping.
    sessions_as_of: datetime = datetime(2025, 12, 31, 0, 0, 0)
    # Stored sales fact (``<out_dir>/sales_fact`` of ``load_sales_fact``) to read sales lines from
    # instead of joining the raw headers and lines; date ranges then prune billing months.
    fact_path: str | None = None
    rules: SiteRules = field(default_factory=SiteRules)
