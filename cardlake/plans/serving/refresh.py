"""End-to-end weekly refresh of an existing lake: catalog data first, then marketplace data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardlake.plans.catalog.backfill import stage_files_if_present
from cardlake.plans.catalog.chain import publish_pulls
from cardlake.plans.listings.chain import run_listing_chain
from cardlake.plans.listings.summary import publish_summary
from cardlake.sources.lake import Lake


def refresh_lake(
    lake: Lake,
    catalog_files: DataFrame,
    listing_files: DataFrame,
    after_stage: Callable[[str], None] = lambda stage: None,
    snapshots_current: bool = False,
) -> None:
    """Ingest landed catalog and listing files, either of which may be empty, and publish all downstream tables.

    New cards are merged into the dimension first so that their listings can be matched. ``after_stage``
    is called with ``catalog`` and then ``market`` as each stage is published. The refresh is idempotent.
    See ``run_listing_chain`` for ``snapshots_current``.
    """
    publish_pulls(lake, stage_files_if_present(lake, catalog_files), keep="merged")
    after_stage("catalog")
    if listing_files.isEmpty():
        publish_summary(lake)
    else:
        run_listing_chain(lake, listing_files, snapshots_current)
    after_stage("market")
