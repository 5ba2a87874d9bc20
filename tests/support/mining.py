"""Brute-force association rule mining that counts every subset of every basket."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import combinations


def subsets(items: Iterable[str]) -> Iterator[tuple[str, ...]]:
    """Yield every non-empty subset as a sorted tuple."""
    items = sorted(items)
    for size in range(1, len(items) + 1):
        yield from combinations(items, size)


def frequent_itemsets(
    baskets: Sequence[Iterable[str]], min_support: str
) -> dict[tuple[str, ...], int]:
    counts = Counter(subset for basket in baskets for subset in subsets(basket))
    return {
        itemset: count
        for itemset, count in counts.items()
        if count >= Fraction(min_support) * len(baskets)
    }


def rules(baskets: Sequence[Iterable[str]], min_support: str) -> Iterator[tuple]:
    """Yield the antecedent, consequent, support, confidence and lift of each rule. Metrics are exact fractions."""
    support = {
        itemset: Fraction(count, len(baskets))
        for itemset, count in frequent_itemsets(baskets, min_support).items()
    }
    for itemset in support:
        for antecedent in subsets(itemset):
            consequent = tuple(item for item in itemset if item not in antecedent)
            if consequent:
                confidence = support[itemset] / support[antecedent]
                yield antecedent, consequent, support[
                    itemset
                ], confidence, confidence / support[consequent]
