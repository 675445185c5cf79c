"""Mappings from dimension table codes to business labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Publisher classes mapped to their is_data_partner codes; "dp" stands for data partner.
PUBLISHER_CLASSES = {"ap": 0, "dp": 1}

# Device classes mapped to their targeting constraint strings (exact match).
DEVICE_CONSTRAINTS = {
    "mobile": ("app", "web", "app,web", "web,app"),
    "desktop": ("desktop",),
    "ott": ("ott",),
    "ctv": ("ctv", "ott,ctv", "ctv,ott"),
}

# Business labels mapped to (business_line code, business_type codes). None matches any type.
BUSINESS_LABELS = {
    "Managed": (0, None),
    "Reseller": (1, (1, 2)),
    "Platform": (1, (3, 5, 6)),
    "Holding Co": (1, (4,)),
}


def device_type(constraints: Column) -> Column:
    """Map targeting constraints to a device class, or null for an unrecognized combination."""
    return coalesce(
        *(
            when(constraints.isin(*values), device)
            for device, values in DEVICE_CONSTRAINTS.items()
        )
    )


def business_label(business_line: Column, business_type: Column) -> Column:
    """Map a campaign's business line and type to a label, or an empty string if none matches."""
    matches = [
        when(
            (
                (business_line == code) & business_type.isin(*types)
                if types
                else business_line == code
            ),
            label,
        )
        for label, (code, types) in BUSINESS_LABELS.items()
    ]
    return coalesce(*matches, lit(""))
