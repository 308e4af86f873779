"""Merging regional lookup workbooks. The broken one is made up for the tests."""

from collections import defaultdict

from tests.support import by_hand
from tests.support.frames import (
    assert_same_rows,
    create_df,
    read_folder,
    rows,
    run_sql,
    write_folder,
)
from tests.support.workbooks import build_workbook
from tillbook.cli import main
from tillbook.plans.map_upkeep import merge_lookup_books
from tillbook.queries import coding
from tillbook.schemas import ITEM_MAP
from tillbook.sources.folder import Folder

BOTH_MAPS_SQL = """
SELECT 'map', 'item', row_no, item_name, gl_account, pwc FROM item_map
UNION ALL SELECT 'map', 'site', row_no, site, site_id, NULL FROM site_map"""


def build_lookup_workbook(items: list[list], sites: list[list] | None = None) -> bytes:
    sheets = {"Base": [["(Item) Name", "GL Account #", "PWC"], *items]}
    return build_workbook(
        sheets | ({"Site": [["Site", "Site_ID"], *sites]} if sites else {})
    )


def test_merge_reports_each_outcome_and_upserts_maps(
    spark, ledger, tmp_path, as_if_large
):
    unchanged = [(1, "same", "1", "X"), (2, "flag", "2", "x"), (4, "open", "4", None)]
    unchanged += [(7, "torn", " ", "x"), (9, None, "9", None)]
    ledger.seed(create_df(spark, ITEM_MAP, [(3, "open", "-", "X"), *unchanged]))
    east = [
        ["same", 1, "x "],
        ["flag", 2],
        ["open", 5, "x"],
        ["torn", 6],
        ["é", 7],
        ["late", "-"],
    ]
    west = [
        ["same", "1"],
        ["flag", 2, "x"],
        ["torn", "06"],
        ["Z", 8, "X"],
        ["Z", 9],
        [None, 1],
    ]
    workbooks = {
        "east.xlsx": build_lookup_workbook([*east, ["late", 1]], [["007", "07"]])
    }
    workbooks |= {"west.xlsx": build_lookup_workbook(west), "broken.xlsx": b"PK"}
    folder = write_folder(tmp_path / "books", workbooks)

    assert rows(merge_lookup_books(Folder(folder), ledger, "merge")) == [
        ("item", "Z", 1, "added", 10, "8", None),
        ("item", "flag", 2, "overruled", 2, "2", "x"),
        ("item", "open", 1, "filled", 3, "5", "x"),
        ("item", "same", 2, "confirmed", 1, "1", "X"),
        ("item", "torn", 2, "disputed", 7, None, "x"),
        ("item", "é", 1, "added", 11, "7", None),
        ("site", "007", 1, "added", 1, "07", None),
    ]
    upserted = [(3, "open", "5", "x"), (10, "Z", "8", None), (11, "é", "7", None)]
    assert_same_rows(ledger.item_map.read(), unchanged + upserted)
    assert rows(
        ledger.map_conflicts.read(), "lookup_name", "file_path", "code", "pwc"
    ) == [
        ("flag", "east.xlsx", "2", None),
        ("flag", "west.xlsx", "2", "x"),
        ("torn", "east.xlsx", "6", None),
        ("torn", "west.xlsx", "06", None),
    ]
    assert rows(ledger.rejected_files.read(), "file_path", "sheet_name") == [
        ("broken.xlsx", "Base"),
        ("broken.xlsx", "Site"),
        ("west.xlsx", "Site"),
    ]

    files_before = [
        read_folder(table.path) for table in (ledger.item_map, ledger.site_map)
    ]
    main(["merge-maps", folder, "--ledger", ledger.root, "--batch-id", "again"])
    assert [
        read_folder(table.path) for table in (ledger.item_map, ledger.site_map)
    ] == files_before


def test_sample_workbook_merge_matches_reference_implementation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    _, map_rows = run_sql(data_dir, BOTH_MAPS_SQL)
    workbooks = by_hand.read_archived_files(data_dir, "lookup_books").items()
    entries = [
        entry for workbook in workbooks for entry in by_hand.mapping_entries(*workbook)
    ]
    max_row_no = {
        kind: max(r[2] for r in map_rows if r[1] == kind) for kind in ("item", "site")
    }
    sources_by_key = defaultdict(dict)
    for source, kind, row_no, name, code, pwc in sorted(
        map_rows + entries, key=lambda row: row[2]
    ):
        has_code = code not in (None, "-") and code.strip(" ")
        if name is not None:
            sources_by_key[kind, name].setdefault(
                source, (row_no, code if has_code else None, pwc)
            )

    expected = []
    for (kind, name), sources in sorted(sources_by_key.items()):
        row_no, code, pwc = sources.pop("map", (None,) * 3)
        proposals = [
            (row[1], "x" if row[2] == "x" else None)
            for row in sources.values()
            if row[1]
        ]
        if not proposals:
            continue
        if code:
            matches_map = set(proposals) == {(code, "x" if pwc == "x" else None)}
            outcome = "confirmed" if matches_map else "overruled"
        elif len(set(proposals)) > 1:
            outcome = "disputed"
        elif row_no is not None:
            outcome, (code, pwc) = "filled", proposals[0]
        else:
            max_row_no[kind] += 1
            outcome, row_no, (code, pwc) = "added", max_row_no[kind], proposals[0]
        expected.append((kind, name, len(proposals), outcome, row_no, code, pwc))
    assert_same_rows(coding.merge_lookup_books(spark, data_dir), expected)
