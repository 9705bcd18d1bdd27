"""Publish counts to the stored values and maintain the published data."""

from labtally.publishing.attaching import attach_folders
from labtally.publishing.corrections import (
    log_changes,
    refresh_after_metadata_edit,
    refresh_from_change_log,
    refresh_from_snapshots,
    snapshot_count_changes,
)
from labtally.publishing.exchange import export_value_sets
from labtally.publishing.functions import publish_functions
from labtally.publishing.importing import import_value_sets
from labtally.publishing.rehearsals import (
    publish_named_tables,
    publish_restart_after_stop,
    republish_after_late_data,
)
from labtally.publishing.runs import (
    append_periods,
    incremental_refresh,
    publish_organism_by_sample,
    publish_organism_by_sample_ward,
    publish_susceptibility_by_code,
    publish_susceptibility_by_sample_ward,
    refresh_reports,
)
from labtally.publishing.upkeep import publish_dry_run, retire_stale_values

__all__ = [
    "append_periods",
    "attach_folders",
    "export_value_sets",
    "import_value_sets",
    "incremental_refresh",
    "log_changes",
    "publish_dry_run",
    "publish_functions",
    "publish_named_tables",
    "publish_organism_by_sample",
    "publish_organism_by_sample_ward",
    "publish_restart_after_stop",
    "publish_susceptibility_by_code",
    "publish_susceptibility_by_sample_ward",
    "refresh_after_metadata_edit",
    "refresh_from_change_log",
    "refresh_from_snapshots",
    "refresh_reports",
    "republish_after_late_data",
    "retire_stale_values",
    "snapshot_count_changes",
]
