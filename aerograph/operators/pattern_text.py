"""Graph patterns written as text, such as ``(a)-[e]->(b); !(b)-[]->(a)``, as joins."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph

_TERM = re.compile(r"(!?)\s*\(\s*(\w*)\s*\)\s*-\s*\[\s*(\w*)\s*\]\s*->\s*\(\s*(\w*)\s*\)")


class Term(NamedTuple):
    """One edge of a pattern: the names of its ends and its own; unnamed ones are numbered."""

    negated: bool
    start: str
    edge: str
    end: str


def read_pattern(pattern: str) -> list[Term]:
    """The terms of a pattern, separated by semicolons."""
    terms = []
    for number, text in enumerate(part for part in pattern.split(";") if part.strip()):
        found = _TERM.fullmatch(text.strip())
        if not found:
            raise ValueError(f"not a pattern term: {text.strip()!r}; write (a)-[e]->(b) or !(a)-[]->(b)")
        negated, *names = found.groups()
        terms.append(Term(bool(negated), *(name or f"_{number}_{place}" for place, name in enumerate(names))))
    plain = [t for t in terms if not t.negated]
    edges, ends = [t.edge for t in terms], {name for t in plain for name in (t.start, t.end)}
    if not plain or len(set(edges)) < len(edges) or set(edges) & ends:
        raise ValueError("a pattern needs a plain term, and every edge a name of its own")
    for t in terms:
        if t.negated and not (t.edge.startswith("_") and {n for n in (t.start, t.end) if not n.startswith("_")} & ends):
            raise ValueError("a negated term has an unnamed edge and starts or ends at a vertex of a plain term")
    return terms


def find_pattern(graph: PropertyGraph, pattern: str, where: dict[str, str] | None = None) -> DataFrame:
    """Every match of ``pattern``, with one struct column for each named vertex and edge.

    A vertex name is bound to one vertex row and a plain term to one edge row,
    so repeated rows repeat a match.  A negated term holds if no edge of any
    label leads from its start to its end.  ``where`` gives SQL conditions by
    name, on the columns of that vertex or edge.  They are applied before the
    joins, which begin at the term with most of them; the order of terms
    changes nothing.
    """
    terms, where = read_pattern(pattern), dict(where or {})
    named = {name for t in terms for name in t[1:] if not name.startswith("_")}
    if unknown := set(where) - named:
        raise ValueError(f"conditions on names that the pattern lacks: {', '.join(sorted(unknown))}")

    def rows(table: DataFrame, name: str) -> DataFrame:
        return (table.where(where[name]) if name in where else table).select(F.struct("*").alias(name))

    matches, bound, rest = None, set(), [t for t in terms if not t.negated]
    while rest:
        near = [t for t in rest if not bound or {t.start, t.end} & bound]
        if not near:
            raise ValueError("parts of the pattern share no vertex; search for each on its own")
        term = max(near, key=lambda t: sum(name in where for name in t[1:]))
        rest.remove(term)
        edges = rows(graph.edges, term.edge)
        ends = {(term.start, "src"), (term.end, "dst")}
        known = [F.col(f"{name}.id") == F.col(f"{term.edge}.{end}") for name, end in sorted(ends) if name in bound]
        matches = matches.join(edges, _all(known)) if known else edges
        for name in sorted({term.start, term.end} - bound):
            own = [F.col(f"{name}.id") == F.col(f"{term.edge}.{end}") for n, end in sorted(ends) if n == name]
            matches = matches.join(rows(graph.vertices, name), _all(own))
        bound |= {term.start, term.end}
    for term in terms:
        if term.negated:
            ends = [(name, end) for name, end in ((term.start, "src"), (term.end, "dst")) if name in bound]
            pairs = graph.edges.select(*[F.col(end).alias(f"{term.edge}_{end}") for _, end in ends]).distinct()
            matches = matches.join(pairs, _all([F.col(f"{name}.id") == F.col(f"{term.edge}_{end}") for name, end in ends]), "left_anti")
    return matches.select(*[c for c in matches.columns if not c.startswith("_")])


def _all(conditions: list[Column]) -> Column:
    joined = conditions[0]
    for condition in conditions[1:]:
        joined &= condition
    return joined


LEAVING_A_COUNTRY = "(country)-[]->(origin); (origin)-[r]->(destination); !(country)-[]->(destination)"


def routes_leaving_a_country(graph: PropertyGraph) -> DataFrame:
    """``countryCode, origin, destination, dist`` of every route to an airport that the origin's country doesn't contain."""
    matches = find_pattern(graph, LEAVING_A_COUNTRY, {
        "country": "labelV = 'country'", "origin": "labelV = 'airport'", "destination": "labelV = 'airport'",
        "r": "labelE = 'route'"})
    return matches.select(F.col("country.code").alias("countryCode"), F.col("origin.id").alias("origin"),
                          F.col("destination.id").alias("destination"), F.col("r.dist").alias("dist"))


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) of routes_leaving_a_country.
ROUTES_LEAVING_A_COUNTRY_SQL = """
SELECT c.code AS countryCode, o.id AS origin, d.id AS destination, r.dist
FROM vertices c JOIN edges e ON e.src = c.id JOIN vertices o ON o.id = e.dst
JOIN edges r ON r.src = o.id JOIN vertices d ON d.id = r.dst
WHERE c.labelV = 'country' AND o.labelV = 'airport' AND d.labelV = 'airport' AND r.labelE = 'route'
  AND NOT EXISTS (SELECT 1 FROM edges x WHERE x.src = c.id AND x.dst = d.id)
"""
