"""Column classification and load order over small catalogs."""

from trustframe.plans import catalog

FIELDS = "table_name string, column_name string, key_type string, reference_table string"
LABELS = "rule_order int, pattern string, pii string, compliance_to_follow string, recommended_encryption string, tag string"


def small_catalog(spark, rows):
    frame = spark.createDataFrame(rows, FIELDS)
    for name in catalog.CATALOG_FIELDS:
        if name not in frame.columns:
            frame = frame.selectExpr("*", f"cast(NULL as string) as {name}")
    return frame


def test_a_caller_can_bring_own_labels(spark):
    columns = small_catalog(spark, [("T", "EmailAddress", "NONE", None), ("T", "badge_no", "NONE", None)])
    built_in = {r.column_name: r.pii for r in catalog.classify_frame(spark, columns).collect()}
    assert built_in == {"EmailAddress": "Yes", "badge_no": "No"}
    rules = spark.createDataFrame([(2, "NO$", "No", None, None, "None"), (1, "^BADGE", "Quasi", "GDPR", "Deterministic", "Sensitive")], LABELS)
    own = {r.column_name: (r.pii, r.tag) for r in catalog.classify_frame(spark, columns, rules).collect()}
    assert own == {"EmailAddress": ("No", "None"), "badge_no": ("Quasi", "Sensitive")}


def test_parents_load_first_and_cycles_have_no_level(spark):
    edges = [("A", "B"), ("B", "C"), ("A", "C"), ("X", "Y"), ("Y", "X"), ("C", "C")]
    tables = small_catalog(spark, [(child, f"k{i}", "FK", parent) for i, (child, parent) in enumerate(edges)])
    levels = {r.table_name: r.load_level for r in catalog.load_levels(spark, tables).collect()}
    assert levels == {"A": 2, "B": 1, "C": 0, "X": None, "Y": None}
