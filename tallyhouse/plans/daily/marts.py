"""Materialized reporting marts, rebuilt only when missing or stale."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from tallyhouse.plans.accounts.profiles import PROFILES_TABLE, account_profile_dim
from tallyhouse.plans.documents.loads import load_account_identifiers, load_master_users
from tallyhouse.plans.fit.verdicts import VERDICTS_TABLE
from tallyhouse.plans.invoices.current import MIRROR_TABLE
from tallyhouse.plans.invoices.mirror import rebuild_mirror
from tallyhouse.plans.metrics.rebuild import METRICS_TABLE, account_metrics_rebuild
from tallyhouse.plans.subscriptions.mart import (
    SUBSCRIPTIONS_TABLE,
    account_subscriptions_rebuild,
)
from tallyhouse.plans.subscriptions.primary import (
    CURRENT_PLAN_TABLE,
    account_current_plan,
)
from tallyhouse.plans.usage.event_import import EVENTS_TABLE, rebuild_events
from tallyhouse.sources.raw import fingerprint_source
from tallyhouse.sources.scratch import run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse

_IDENTIFIERS = "src_account_identifiers"
_MASTERS = "src_master_users"


@dataclass(frozen=True)
class _TableSpec:
    """A table's build job, raw sources and upstream warehouse tables."""

    job: Callable
    sources: Sequence[str]
    tables: Sequence[str] = ()


class Marts:
    """A warehouse's marts as of a given timestamp."""

    def __init__(self, source_dir: str, warehouse: Warehouse, as_of: datetime):
        self.source_dir = source_dir
        self.warehouse = warehouse
        self.as_of = as_of
        self._recipes = {
            _IDENTIFIERS: _TableSpec(load_account_identifiers, ["snapshot_lines"]),
            _MASTERS: _TableSpec(load_master_users, ["snapshot_lines"]),
            METRICS_TABLE: _TableSpec(
                partial(account_metrics_rebuild, as_of=as_of), ["snapshot_lines"]
            ),
            PROFILES_TABLE: _TableSpec(
                account_profile_dim,
                ["fit_verdicts", "onboarding_answers"],
                [METRICS_TABLE, VERDICTS_TABLE],
            ),
            SUBSCRIPTIONS_TABLE: _TableSpec(
                partial(account_subscriptions_rebuild, as_of=as_of),
                ["billing_events"],
                [_IDENTIFIERS, _MASTERS],
            ),
            CURRENT_PLAN_TABLE: _TableSpec(
                partial(account_current_plan, as_of=as_of), [], [SUBSCRIPTIONS_TABLE]
            ),
            MIRROR_TABLE: _TableSpec(rebuild_mirror, ["invoice_versions"]),
            EVENTS_TABLE: _TableSpec(
                partial(rebuild_events, settled=as_of.date()), ["product_events"]
            ),
        }

    def fresh(self, *names: str) -> dict[str, Table]:
        """Return the named tables, rebuilding them and their upstream marts if missing or stale."""
        if dependencies := {
            table
            for name in names
            for table in self._recipes[name].tables
            if table in self._recipes
        }:
            self.fresh(*dependencies)
        tables = run_concurrently(
            self.warehouse.spark, *(partial(self._refresh, name) for name in names)
        )
        return dict(zip(names, tables, strict=True))

    def _refresh(self, name: str) -> Table:
        """Rebuild the table if it is missing or stale.

        Input versions are captured before the build and recorded after it, so an interrupted build or an input
        that changes mid-build leaves the table stale.
        """
        spark = self.warehouse.spark
        spec = self._recipes[name]
        table = self.warehouse.table(name)
        input_versions = {"as_of": self.as_of.isoformat()}
        input_versions |= {
            source: fingerprint_source(spark, self.source_dir, source)
            for source in spec.sources
        }
        input_versions |= {
            upstream: self.warehouse.table(upstream).last_write
            for upstream in spec.tables
        }
        if table.state.get("built_from") != input_versions | {name: table.last_write}:
            spec.job(spark, self.source_dir, self.warehouse.root.uri)
            table = self.warehouse.table(name)
            table.record({"built_from": input_versions | {name: table.last_write}})
        return table
