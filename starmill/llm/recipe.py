"""Training set configuration: the source-to-domain mapping, mixture weights and shard count."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from starmill.llm.mixing import Level

NUM_SHARDS = 24

# The curated sources of each domain. All other sources are web text.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
}

DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def source_to_domain() -> Column:
    """Map each row's ``source`` to its domain."""
    curated_domains = (
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*curated_domains, lit("web"))


def build_mixture_levels(domain_col: str) -> list[Level]:
    """Build the mixture hierarchy: weighted domains (``domain_col``), weighted languages, then uniform sources."""
    return [
        Level(domain_col, DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]
