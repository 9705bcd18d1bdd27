"""Compile a report plan to Spark SQL that can be stored in a catalog.

Unlike a :class:`~labtally.plans.tally.Tally`, the SQL does not resolve metadata up front: fields,
tags and cells are looked up at query time. It still scans the values once, and packs each hit into
one bigint, with the field id in the upper 32 bits and the entry id in the lower 32. Both ids are
assigned within hash buckets to avoid sorting all the metadata in a single task.

Join input sizes are unknown in advance, so the SQL has no broadcast hints. Instead, the lookups
joined to the value rows and hits contain no joins themselves. This lets Spark estimate their size
from the table files and decide on each run whether to broadcast them.
"""

from __future__ import annotations

from labtally.functions.text import sql_literal
from labtally.operators import matching
from labtally.operators.cells import CellScope, FixedComboScope
from labtally.operators.workload import Workload
from labtally.plans.tally import ReportPlan
from labtally.settings import Fields

_REPORT_TEMPLATE = """
WITH fields AS (
    SELECT *, dense_rank() OVER (PARTITION BY lot ORDER BY dataelementid) * 64L + lot AS field
    FROM (SELECT *, hash(dataelementid) & 63 AS lot FROM ({fields}))
), entries AS (
    SELECT *, dense_rank() OVER (PARTITION BY lot ORDER BY axis, text, target, combo) * 64L + lot
              AS entry
    FROM (SELECT *, hash(target) & 63 AS lot FROM ({entries}))
), targets AS (
    SELECT axis, entry, target, combo FROM entries GROUP BY lot, axis, entry, target, combo
), resolved AS (
    SELECT programstageinstanceid, {hits} AS hits
    FROM {tables}.trackedentitydatavalue
    JOIN fields USING (dataelementid)
    JOIN entries USING (axis, scope)
    WHERE value <> '' AND text = if(by_initial, left(value, 1), value)
    GROUP BY programstageinstanceid
), placed AS (
    SELECT programstageinstanceid, organisationunitid AS sourceid,
           trunc(executiondate, 'month') AS startdate, hits
    FROM resolved JOIN {tables}.programstageinstance USING (programstageinstanceid)
), chosen0 AS (
    SELECT {dealing} programstageinstanceid, target AS deid, sourceid, startdate,
           {combo} AS categorycomboid, hits
    FROM {measure_hits}
){chosen}, counted AS (
    SELECT deid, sourceid, startdate, categorycomboid, {options}, {weight} AS combinations
    FROM chosen{last} {grouping}
), cell_options AS (
    SELECT categorycomboid, categoryoptioncomboid, collect_set(categoryoptionid) AS held
    FROM {tables}.categorycombos_optioncombos
    JOIN {tables}.categoryoptioncombos_categoryoptions USING (categoryoptioncomboid)
    WHERE {in_scope}
    GROUP BY ALL
), cell_index AS (
    SELECT categorycomboid, {options}, categoryoptioncomboid
    FROM cell_options
    {each_held}
    WHERE {reachable}
), counts AS (
    SELECT deid, sourceid, startdate, last_day(startdate) AS enddate, categoryoptioncomboid,
           sum(combinations) AS value
    FROM counted JOIN cell_index USING (categorycomboid, {options})
    GROUP BY deid, sourceid, startdate, categoryoptioncomboid
)
SELECT deid, sourceid, startdate, enddate, periodid, categoryoptioncomboid, value
FROM counts LEFT JOIN {tables}.reportperiod USING (startdate, enddate)
"""

_AXIS_CTE_TEMPLATE = """, chosen{axis} AS (
    SELECT * EXCEPT (hit, axis, entry, target, combo), target AS option{axis}
    FROM {hits}
)"""

_HIT_ID_EXPR = "shiftleft(field, 32) + entry"


def build_report_sql(
    plan: ReportPlan, namespace: str, workload: Workload | None = None
) -> str:
    """Build the plan's report query over the tables in ``namespace``. Row order is unspecified.

    With a ``workload``, events are repartitioned accordingly before being expanded and counted.
    Otherwise Spark sizes the partitions, and combinations are pre-aggregated before the cell join.
    """
    axes = (plan.measure, *plan.axes)
    field_queries, entry_queries = [], []
    for axis_index, axis in enumerate(axes):
        scope_expr, lookup_sql = _rule_sql(axis.rule, namespace)
        field_queries.append(
            f"SELECT dataelementid, {axis_index} AS axis, {scope_expr} AS scope,"
            f" {axis.rule.by_initial} AS by_initial"
            f" FROM {namespace}.dataelement WHERE {_field_filter_sql(axis.fields)}"
        )
        entry_queries.append(
            f"SELECT {axis_index} AS axis, * FROM ({lookup_sql}) AS known(scope, text, target, combo)"
        )

    def render_per_axis(separator: str, template: str) -> str:
        return separator.join(
            template.format(axis_index) for axis_index in range(1, len(plan.axes) + 1)
        )

    hits_expr = f"collect_set({_HIT_ID_EXPR})"
    if any(axis.rule.by_initial for axis in axes):
        # Distinct values with the same first character count as separate hits of the same entry.
        hits_expr = f"collect_set(struct({_HIT_ID_EXPR} AS hit, if(by_initial, value, NULL) AS spelling)).hit"
    axis_ctes = (
        _AXIS_CTE_TEMPLATE.format(
            axis=axis_index, hits=_hit_join_sql(f"chosen{axis_index - 1}", axis_index)
        )
        for axis_index in range(1, len(axes))
    )
    repartition_hint = ""
    weight_expr = "count(*)"
    group_by_clause = "GROUP BY ALL"
    if workload is not None:
        repartition_hint = (
            f"/*+ REPARTITION({workload.tasks:d}, {', '.join(workload.key)}) */"
        )
        weight_expr, group_by_clause = "1L", ""
    combo_expr, scope_filter = _cells(plan.cells, namespace)
    return _REPORT_TEMPLATE.format(
        tables=namespace,
        fields="\n    UNION ALL ".join(field_queries),
        entries="\n    UNION ALL ".join(entry_queries),
        combo=combo_expr,
        in_scope=scope_filter,
        hits=hits_expr,
        dealing=repartition_hint,
        measure_hits=_hit_join_sql("placed", 0),
        chosen="".join(axis_ctes),
        last=len(plan.axes),
        weight=weight_expr,
        grouping=group_by_clause,
        options=render_per_axis(", ", "option{0}"),
        each_held=render_per_axis(" ", "LATERAL VIEW explode(held) AS option{0}"),
        reachable=render_per_axis(
            " AND ", "option{0} IN (SELECT target FROM entries WHERE axis = {0})"
        ),
    )


def _hit_join_sql(events_cte: str, axis_index: int) -> str:
    """Return SQL that explodes the hits of ``events_cte`` and joins them to one axis's targets."""
    return (
        f"(SELECT *, explode(hits) AS hit FROM {events_cte})"
        f" JOIN targets ON axis = {axis_index} AND entry = (hit & {2**32 - 1})"
    )


def _field_filter_sql(fields: Fields) -> str:
    if fields.code is not None:
        return f"code = {sql_literal(fields.code)}"
    if fields.uid is not None:
        return f"uid = {sql_literal(fields.uid)}"
    return f"array_contains(groupuids, {sql_literal(fields.group)})"


def _rule_sql(rule: matching.Rule, namespace: str) -> tuple[str, str]:
    """Return the rule's field scope expression and its (scope, text, target, combo) lookup query.

    A value matches only the lookup rows that have the same scope as its field.
    """
    measures_sql = f"dataelementid, categorycomboid FROM {namespace}.dataelement"
    options_sql = f"categoryoptionid, NULL FROM {namespace}.dataelementcategoryoption"
    explode_sql = "LATERAL VIEW explode(attributevalues) AS"
    match rule:
        case matching.ElementByCode():
            return "''", f"SELECT '', code, {measures_sql}"
        case matching.ElementByPrefix(length, pattern):
            code_filter = f"code LIKE {sql_literal(pattern)}"
            return (
                "''",
                f"SELECT '', left(code, {length:d}), {measures_sql} WHERE {code_filter}",
            )
        case matching.ElementByTag(suffix, has_suffix):
            code_filter = f"endswith(code, {sql_literal(suffix)}) = {has_suffix}"
            return (
                "''",
                f"SELECT '', tag.value, {measures_sql} {explode_sql} tag WHERE {code_filter}",
            )
        case matching.OptionByCode():
            return "''", f"SELECT '', code, {options_sql}"
        case matching.OptionByTagPair():
            tag_pairs_sql = f"{explode_sql} drug {explode_sql} tag WHERE drug.attributeid IS NOT NULL"
            return (
                "code",
                f"SELECT drug.value AS drug, tag.value, {options_sql} {tag_pairs_sql}",
            )
        case matching.OptionByInitial():
            prefix_expr = "left(code, length(code) - 1)"
            return (
                "concat_ws('', code, '_')",
                f"SELECT {prefix_expr}, right(code, 1), {options_sql}",
            )
    raise ValueError(f"{rule} has no form in SQL")


def _cells(scope: CellScope, namespace: str) -> tuple[str, str]:
    """Return the combo expression for a measure hit's cell lookup and the in-scope cell filter."""
    if isinstance(scope, FixedComboScope):
        cell_ids_sql = (
            f"SELECT categoryoptioncomboid FROM {namespace}.categoryoptioncombo"
        )
        combo_expr = f"{scope.combo_id:d}L"
        return (
            combo_expr,
            f"categorycomboid = {combo_expr} AND categoryoptioncomboid IN ({cell_ids_sql})",
        )
    exists_filter = (
        f"categorycomboid IN (SELECT categorycomboid FROM {namespace}.categorycombo)"
    )
    exclusion_filter = (
        "" if scope.excluded is None else f" AND categorycomboid <> {scope.excluded:d}"
    )
    return "combo", exists_filter + exclusion_filter
