"""Brute-force definitions used as test oracles."""


def maximal(sets):
    """Distinct sets not strictly contained in another input set."""
    uniq = {frozenset(s) for s in sets if s}
    return {s for s in uniq if not any(s < t for t in uniq)}


def strict_pairs(sets):
    uniq = {frozenset(s) for s in sets if s}
    return {(a, b) for a in uniq for b in uniq if a < b}
