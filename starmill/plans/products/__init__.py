"""Product jobs: descriptions, XML extraction and the assembly hierarchy."""

from starmill.plans.products.assemblies import assembly_roots
from starmill.plans.products.descriptions import (
    check_culture_mapping,
    product_description_load,
    product_description_refresh,
)
from starmill.plans.products.documents import catalog_description, manufacturing_steps

__all__ = [
    "assembly_roots",
    "catalog_description",
    "check_culture_mapping",
    "manufacturing_steps",
    "product_description_load",
    "product_description_refresh",
]
