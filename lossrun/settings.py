"""Parameters of a report run.

The reports never read the clock: the valuation date ``as_of`` is an explicit
setting, so a rerun of the same batch gives the same figures.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportSettings:
    """Business parameters shared by every job.

    as_of:           valuation time; fixes default report windows and the
                     look-back of the prior-run check.
    roster_systems:  administration systems whose rows put a customer on the
                     roster of a report.
    threshold:       benefits used fewer times than this fold into ``other_label``.
    other_label:     label of the folded benefit line.
    lookback_days:   how far back a utilization run counts as recent.
    output_dir:      where documents, logs and materialized tables go; when
                     None, a folder under the session's checkpoint directory.
    """

    as_of: dt.datetime = dt.datetime(2026, 7, 28, 0, 0, 0)
    roster_systems: tuple[str, ...] = ("WYN", "GEN")
    threshold: int = 5
    other_label: str = "Other"
    lookback_days: int = 183
    output_dir: str | None = None
    report_types: tuple[str, ...] = field(default=("B", "E", "U"))

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT_SETTINGS = ReportSettings()
