"""Graph-pattern operators over triple tables, in the manner of SPARQL SELECT queries.

A graph is a DataFrame ``s, p, o, o_kind, o_dt, o_lang`` (plus any scope columns such as
``window_start``). Solutions are DataFrames with one column per variable holding the term's text;
an object variable also carries ``<var>_kind``, ``<var>_dt`` and ``<var>_lang`` so that joins
and tests can compare whole terms. NULL means unbound. Every operator keeps the scope columns
in its keys, so one plan answers a query for all windows at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgraph.vocab import XSD_STRING

TERM_COLUMNS = ("s", "p", "o", "o_kind", "o_dt", "o_lang")
META = ("_kind", "_dt", "_lang")


@dataclass(frozen=True)
class Lit:
    """A literal constant; a plain literal is ``xsd:string`` typed."""

    text: str
    dt: str | None = None
    lang: str | None = None


@dataclass(frozen=True)
class Var:
    name: str


def var(x) -> Var | None:
    if isinstance(x, Var):
        return x
    if isinstance(x, str) and x.startswith("?"):
        return Var(x[1:])
    return None


def normalise_home_graph(home_graph: DataFrame, keep_home: bool = False) -> DataFrame:
    """Terms of stored home descriptions made comparable.

    Blank nodes become ``_:<home_id>:<label>`` (labels are local to a home), language tags are
    lower-cased, and a literal without datatype or tag is typed ``xsd:string``. Repeated triples
    collapse unless ``keep_home`` asks for the home of each triple too.
    """
    def node(c: str, kind: Column) -> Column:
        scoped = F.concat(F.lit("_:"), F.col("home_id").cast("string"), F.lit(":"), F.substring(F.col(c), 3, 1 << 30))
        return F.when(kind, scoped).otherwise(F.col(c))

    g = home_graph.select(
        "home_id",
        node("s", F.col("s").startswith("_:")).alias("s"),
        "p",
        node("o", F.col("o_kind") == "bnode").alias("o"),
        "o_kind",
        F.when(
            (F.col("o_kind") == "literal") & F.col("o_dt").isNull() & F.col("o_lang").isNull(), F.lit(XSD_STRING)
        ).otherwise(F.col("o_dt")).alias("o_dt"),
        F.lower("o_lang").alias("o_lang"),
    )
    return g.distinct() if keep_home else g.drop("home_id").distinct()


def _term_filter(col: str, kind: str, dt: str, lang: str, const) -> Column:
    if isinstance(const, Lit):
        dt_val = const.dt if (const.dt or const.lang) else XSD_STRING
        cond = (F.col(col) == const.text) & (F.col(kind) == "literal")
        cond &= F.col(dt).eqNullSafe(F.lit(None if const.lang else dt_val))
        return cond & F.col(lang).eqNullSafe(F.lit(const.lang.lower() if const.lang else None))
    return (F.col(col) == const) & (F.col(kind) != "literal")


def match(graph: DataFrame, s, p, o, scope=(), node_object: bool = False) -> DataFrame:
    """Solutions of one triple pattern. Variables are ``'?name'`` strings; other values are
    constants (an IRI string, or ``Lit``). A repeated variable forces equal terms.
    ``node_object`` keeps only IRI and blank objects, for a variable later joined as a subject.
    """
    g = graph
    cond = F.lit(True)
    if var(s) is None:
        cond &= F.col("s") == s
    if var(p) is None:
        cond &= F.col("p") == p
    if var(o) is None:
        cond &= _term_filter("o", "o_kind", "o_dt", "o_lang", o)
    elif node_object:
        cond &= F.col("o_kind") != "literal"
    g = g.where(cond)
    cols, seen = list(scope), {}
    for pos, term in (("s", s), ("p", p), ("o", o)):
        v = var(term)
        if v is None:
            continue
        if v.name in seen:
            g = g.where(F.col(seen[v.name]) == F.col(pos))
            if pos == "o":  # the other place holds a node, which no literal equals
                g = g.where(F.col("o_kind") != "literal")
            continue
        seen[v.name] = pos
        cols.append(F.col(pos).alias(v.name))
        if pos == "o":
            cols += [F.col("o" + m).alias(v.name + m) for m in META]
    return g.select(*cols)


def variables(sol: DataFrame) -> list[str]:
    names = set(sol.columns)
    return [c for c in sol.columns if not any(c.endswith(m) and c[: -len(m)] in names for m in META)]


def _shared(left: DataFrame, right: DataFrame, scope) -> list[str]:
    rv = set(variables(right))
    return [v for v in variables(left) if v in rv and v not in scope]


def _same_term(v: str, left: DataFrame, right: DataFrame, names: dict[str, str]) -> list[Column]:
    """Conditions for one RDF term in both: equal text, and kind, datatype and language where they are known."""
    same, kind = [F.col(v) == F.col(names[v])], v + META[0]
    if kind in left.columns and kind in right.columns:
        same += [F.col(v + m).eqNullSafe(F.col(names[v + m])) for m in META]
    elif kind in left.columns or kind in right.columns:  # a node on the other side
        same.append(F.col(kind) != "literal")
    return same


def _joined(left: DataFrame, right: DataFrame, scope, how: str, condition: Column | None = None) -> DataFrame:
    """Join on the scope and the shared variables, whose columns come from the left side, and on ``condition``."""
    on = list(scope) + _shared(left, right, scope)
    names = {c: f"_right_{c}" for c in right.columns if c in left.columns}
    same = [c for v in on for c in _same_term(v, left, right, names)] + ([] if condition is None else [condition])
    both = left.join(right.withColumnsRenamed(names), on=reduce(lambda a, b: a & b, same, F.lit(True)), how=how)
    return both.select(*on, *(c for c in both.columns if c not in on and c not in names.values()))


def join(left: DataFrame, right: DataFrame, scope=(), how: str = "inner", condition: Column | None = None) -> DataFrame:
    """Natural join on the scope and the shared variables (basic graph pattern).

    Terms are equal if text, kind, datatype and language are. ``condition`` may use the columns of both sides.
    """
    return _joined(left, right, scope, how, condition)


def optional(left: DataFrame, right: DataFrame, scope=(), condition: Column | None = None) -> DataFrame:
    """``OPTIONAL``: every left solution, extended by each compatible right one when any exists.

    ``condition`` is the filter inside the optional part; it may use the variables of both sides.
    """
    return _joined(left, right, scope, "left", condition)


def exists(left: DataFrame, right: DataFrame, scope=(), condition: Column | None = None) -> DataFrame:
    """``FILTER EXISTS``: left solutions with at least one compatible right solution that meets ``condition``."""
    return _joined(left, right, scope, "left_semi", condition)


def not_exists(left: DataFrame, right: DataFrame, scope=(), condition: Column | None = None) -> DataFrame:
    """``FILTER NOT EXISTS``: the left solutions that ``exists`` drops."""
    return _joined(left, right, scope, "left_anti", condition)


def minus(left: DataFrame, right: DataFrame, scope=(), bound=()) -> DataFrame:
    """``MINUS``: drop left solutions compatible with a right one sharing a bound variable.

    With no shared variable nothing is removed. A variable that is unbound on either side is compatible with
    anything. Name in ``bound`` the shared variables that are bound everywhere: one join on all of them then does the
    work; otherwise each shared variable takes a join of its own.
    """
    shared = _shared(left, right, scope)
    names = {c: f"_right_{c}" for c in right.columns if c in left.columns}
    right_side = right.select(*(F.col(c).alias(n) for c, n in names.items()), *(c for v in shared if (c := v + META[0]) in right.columns and c not in names)).distinct()

    def same(v: str) -> Column:
        return reduce(lambda a, b: a & b, _same_term(v, left, right, names))

    for keys in [tuple(bound)] if bound else [(v,) for v in shared]:
        on = [F.col(c) == F.col(names[c]) for c in scope] + [same(v) for v in keys]
        on += [F.col(v).isNull() | F.col(names[v]).isNull() | same(v) for v in shared if v not in keys]
        left = left.join(right_side, on=reduce(lambda a, b: a & b, on), how="left_anti")
    return left


def union(left: DataFrame, right: DataFrame) -> DataFrame:
    """``UNION``: a bag; variables missing on one side are unbound there."""
    return left.unionByName(right, allowMissingColumns=True)


def compatible_join(left: DataFrame, right: DataFrame, always, maybe, scope=()) -> DataFrame:
    """Join where the ``maybe`` variables may be unbound on either side and unbound matches anything.

    The ``always`` variables are bound on both sides, and may be none. A pair of solutions has to agree on the variables
    that both bind, which depends on what each binds. So every solution is dealt out once for each set of variables that a
    partner may bind, with the terms to agree on as its key, and one equi-join finds each pair exactly once. The result binds
    whichever side is bound.
    """
    keys = [*scope, *always]

    def cols_of(v: str) -> list[str]:
        return [c for c in (v, *(v + m for m in META)) if c in left.columns or c in right.columns]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        bound = reduce(lambda a, b: a + b, [F.when(F.col(v).isNotNull(), 1 << i).otherwise(0) for i, v in enumerate(maybe)], F.lit(0))
        side = side.withColumn(own, bound).withColumn(other, F.explode(F.array(*map(F.lit, range(1 << len(maybe))))))
        terms = {}
        for i, v in enumerate(maybe):
            both = F.col(own).bitwiseAND(F.col(other)).bitwiseAND(F.lit(1 << i)) != 0
            terms |= {"_key_" + c: F.when(both, F.col(c)) for c in cols_of(v) if c in left.columns and c in right.columns}
        return side.withColumns(terms)

    l, r = dealt(left, "_left", "_right").alias("l"), dealt(right, "_right", "_left").alias("r")
    on = [F.col("l." + k) == F.col("r." + k) for k in [*keys, "_left", "_right"]]
    on += [F.col("l." + c).eqNullSafe(F.col("r." + c)) for c in l.columns if c.startswith("_key_")]
    joined = l.join(r, on=reduce(lambda a, b: a & b, on), how="inner")
    out, merged = [F.col("l." + k).alias(k) for k in keys], set(keys)
    for v in maybe:
        for c in cols_of(v):
            lc = F.col("l." + c) if c in left.columns else F.lit(None)
            rc = F.col("r." + c) if c in right.columns else F.lit(None)
            out.append(F.when(F.col("l." + v).isNotNull(), lc).otherwise(rc).alias(c))
            merged.add(c)
    out += [F.col("l." + c).alias(c) for c in left.columns if c not in merged]
    out += [F.col("r." + c).alias(c) for c in right.columns if c not in merged and c not in left.columns]
    return joined.select(*out)


def values(sol: DataFrame, rows, var_names, scope=()) -> DataFrame:
    """``VALUES``: join compatibly with an inline table; ``None`` in a row is ``UNDEF``.

    The inline table comes from the query text, so it is tiny: each solution is compared with all its rows in place, and
    comes out once for every row that it agrees with.
    """
    shared = [v for v in var_names if v in variables(sol)]

    def equals(v: str, const) -> Column:
        lit = const if isinstance(const, Lit) else Lit(const)
        if v + "_kind" in sol.columns:
            return _term_filter(v, v + "_kind", v + "_dt", v + "_lang", lit)
        return F.col(v) == lit.text

    def constant(c) -> Column:
        return F.lit(None).cast("string") if c is None else F.lit(c.text if isinstance(c, Lit) else c)

    new = [v for v in var_names if v not in shared]
    matches = []
    for row in rows:
        binding = dict(zip(var_names, row))
        agrees = reduce(lambda a, b: a & b, [equals(v, binding[v]) for v in shared if binding[v] is not None], F.lit(True))
        matches.append(F.when(agrees, F.struct(F.lit(True).alias("_agrees"), *[constant(binding[v]).alias(v) for v in new])))
    found = sol.withColumn("_row", F.explode(F.array_compact(F.array(*matches))))
    return found.select(*sol.columns, *[F.col("_row")[v].alias(v) for v in new])


def numeric_aggregates(sol: DataFrame, by, value: Column) -> DataFrame:
    """COUNT, SUM, AVG, MIN and MAX of a numeric expression per group, as SPARQL computes them.

    ``value`` is NULL where a solution's term is not a number; one such solution makes the sum,
    average and extremes of its group unbound (an error), while the count still counts it.
    Every aggregate is a plain partial/final aggregate, so no group is gathered in one place.
    """
    agg = sol.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sum(value).alias("_sum"),
        F.avg(value).alias("_avg"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.bool_and(value.isNotNull()).alias("_ok"),
    )
    ok = F.col("_ok")
    return agg.select(
        *by,
        "n",
        F.when(ok, F.col("_sum")).alias("total"),
        F.when(ok, F.col("_avg")).alias("mean"),
        F.when(ok, F.col("_min")).alias("lo"),
        F.when(ok, F.col("_max")).alias("hi"),
    )


def number_rows(df: DataFrame, order, name: str = "rank", scope=()) -> DataFrame:
    """Number the rows of each ``scope`` (or of the whole table) 1..n in a total order, without one task holding them all.

    The table is range-sorted, its sorted partitions are saved with ``checkpoint`` so that the order is fixed, and each row's
    number is the number of its scope's rows in earlier partitions plus its position within its own.
    """
    s = df.orderBy(*scope, *order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    s = s.checkpoint(eager=True)
    counts = s.groupBy(*scope, "_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_m0"))
    earlier = Window.partitionBy(*scope).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    offsets = offsets.withColumnsRenamed({c: "_of_" + c for c in (*scope, "_pid")})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_of_" + c)) for c in (*scope, "_pid")])
    # Without a scope there is one offset for each partition.
    ranked = s.join(offsets if scope else F.broadcast(offsets), same)
    return ranked.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long")).select(*df.columns, name)


def slice_rows(df: DataFrame, order, offset: int, limit: int, name: str = "rank", scope=()) -> DataFrame:
    """``ORDER BY ... OFFSET o LIMIT n`` in each ``scope`` (or the whole table), with the position: a top-(o+n) per task, merged."""
    top = df if scope else df.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn(name, F.row_number().over(Window.partitionBy(*scope).orderBy(*order)).cast("long"))
    return ranked.where(F.col(name) <= offset + limit).where(F.col(name) > offset)


def closure(edges: DataFrame, src: str = "a", dst: str = "b", with_depth: bool = False, scope=()) -> DataFrame:
    """Distinct pairs joined by a path of one or more edges (``p+``) within their ``scope``, ending on cycles.

    Semi-naive evaluation: each round joins only the pairs found in the previous round with the edges and keeps those not
    yet known, for all scopes at once, until no new pair appears. A round writes its new pairs only, so the plan never grows
    with the path length; the rounds' files are joined to one now and then. With ``with_depth`` the result carries the length
    of the shortest path.
    """
    scope, a, b = list(scope), F.col(src).alias("_a"), F.col(dst).alias("_b")
    e = edges.select(*scope, a, b).distinct()
    frontier = e.withColumn("_d", F.lit(1)).checkpoint(eager=True)
    e, rounds, depth = frontier.drop("_d"), [frontier], 1
    while True:
        depth += 1
        known = reduce(DataFrame.unionByName, rounds)
        if len(rounds) == 10:
            known = known.checkpoint(eager=True)
            rounds = [known]
        steps = frontier.select(*scope, "_a", F.col("_b").alias("_at")).join(e.withColumnRenamed("_a", "_at"), [*scope, "_at"])
        frontier = (
            steps.select(*scope, "_a", "_b").distinct()
            .join(known.select(*scope, "_a", "_b"), [*scope, "_a", "_b"], "left_anti")
            .withColumn("_d", F.lit(depth))
            .checkpoint(eager=True)
        )
        if frontier.isEmpty():
            break
        rounds.append(frontier)
    out = known.select(*scope, F.col("_a").alias(src), F.col("_b").alias(dst), F.col("_d").alias("depth"))
    return out if with_depth else out.drop("depth")


@dataclass(frozen=True)
class Inverse:
    """``^p``: walk a step from object to subject."""

    step: object


@dataclass(frozen=True)
class Alternative:
    """``p1|p2|...``: any of the steps."""

    steps: tuple


@dataclass(frozen=True)
class NotIn:
    """``!(p1|p2)``: any predicate outside the set (forward direction)."""

    predicates: tuple


def _step_pairs(graph: DataFrame, step, scope) -> DataFrame:
    """``scope, _a, _b`` node pairs joined by one path step."""
    nodes = graph.where(F.col("o_kind") != "literal")
    if isinstance(step, Inverse):
        return _step_pairs(graph, step.step, scope).select(*scope, F.col("_b").alias("_a"), F.col("_a").alias("_b"))
    if isinstance(step, Alternative):
        return reduce(lambda a, b: a.unionByName(b), [_step_pairs(graph, s, scope) for s in step.steps])
    if isinstance(step, NotIn):
        chosen = nodes.where(~F.col("p").isin(*step.predicates))
    else:
        chosen = nodes.where(F.col("p") == step)
    return chosen.select(*scope, F.col("s").alias("_a"), F.col("o").alias("_b"))


def path(graph: DataFrame, start: str, steps, end: str, scope=()) -> DataFrame:
    """Solutions of a sequence path ``steps[0]/steps[1]/...`` from ``?start`` to ``?end``.

    Each step is a predicate IRI, ``Inverse``, ``Alternative`` or ``NotIn``. Steps are joined on
    the intermediate node (and the scope), one hash join per step; the result is a bag, as
    SPARQL's sequence paths over the intermediate nodes are.
    """
    scope = list(scope)
    current = _step_pairs(graph, steps[0], scope).withColumnRenamed("_a", start).withColumnRenamed("_b", "_at")
    for step in steps[1:]:
        nxt = _step_pairs(graph, step, scope).withColumnRenamed("_a", "_at").withColumnRenamed("_b", "_next")
        current = current.join(nxt, scope + ["_at"]).drop("_at").withColumnRenamed("_next", "_at")
    return current.withColumnRenamed("_at", end)


def reachable(graph: DataFrame, step, mode: str = "+", start: str = "a", end: str = "b", scope=()) -> DataFrame:
    """Distinct pairs connected by ``step+`` (one or more), ``step*`` (zero or more) or ``step?`` (zero or one).

    Paths stay within one ``scope``, such as a window's graph, and all scopes are searched at once. Zero-length pairs join every
    node of a graph (every subject and IRI or blank object) to itself.
    """
    scope = list(scope)
    pairs = _step_pairs(graph, step, scope)
    if mode == "+":
        out = closure(pairs, "_a", "_b", scope=scope)
    elif mode in ("*", "?"):
        nodes = graph.select(*scope, F.col("s").alias("_a")).unionByName(
            graph.where(F.col("o_kind") != "literal").select(*scope, F.col("o").alias("_a"))
        ).distinct()
        zero = nodes.select(*scope, "_a", F.col("_a").alias("_b"))
        more = closure(pairs, "_a", "_b", scope=scope) if mode == "*" else pairs.distinct()
        out = zero.unionByName(more).distinct()
    else:
        raise ValueError("mode is one of +, * or ?")
    return out.select(*scope, F.col("_a").alias(start), F.col("_b").alias(end))
