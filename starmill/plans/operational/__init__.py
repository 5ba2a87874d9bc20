"""Jobs that convert and load the operational database's exports and install its schemas."""

from starmill.plans.operational.exports import (
    address_export_load,
    legacy_export_convert,
)
from starmill.plans.operational.install import operational_schema_install

__all__ = ["address_export_load", "legacy_export_convert", "operational_schema_install"]
