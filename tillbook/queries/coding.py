"""Queries that maintain and validate the item and site mapping tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import map_edits
from tillbook.operators.cleaning import drop_empty_amounts
from tillbook.operators.mapping import ITEMS, SITES, resolve_duplicates
from tillbook.plans import map_upkeep, modelling
from tillbook.queries.workspace import BATCH_ID, create_ledger, unpacked
from tillbook.reports import coding, spelling
from tillbook.sources.dataset import Dataset
from tillbook.sources.folder import Folder


def dedupe_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both maps to one effective row per name, flagging conflicting duplicates."""
    return resolve_duplicates(*Dataset(spark, data_dir).maps)


def register_unmapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sold items that are missing from the item map, and return the map."""
    data = Dataset(spark, data_dir)
    item_map = create_ledger(spark).seed(item_map=data.item_map).item_map
    map_upkeep.register_names(item_map, ITEMS, drop_empty_amounts(data.sales))
    return item_map.read()


def register_unmapped_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sites that have sales but are missing from the site map, and return the map."""
    data = Dataset(spark, data_dir)
    site_map = create_ledger(spark).seed(site_map=data.site_map).site_map
    map_upkeep.register_names(site_map, SITES, drop_empty_amounts(data.sales))
    return site_map.read()


def apply_map_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit log into the item map, and return the map."""
    data = Dataset(spark, data_dir)
    item_map = create_ledger(spark).seed(item_map=data.item_map).item_map
    map_upkeep.apply_map_edits(item_map, data.map_edits)
    return item_map.read()


def merge_lookup_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regional lookup workbooks into the maps, and return the outcome for each name."""
    data = Dataset(spark, data_dir)
    folder = Folder(unpacked(data, "lookup_books"), recursive=True)
    return map_upkeep.merge_lookup_books(
        folder, create_ledger(spark).seed(*data.maps), BATCH_ID
    )


def recode_stored_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repost the stored journal using the current maps, and return the reclassifications."""
    data = Dataset(spark, data_dir)
    return map_upkeep.recode_journal(
        create_ledger(spark).seed(*data.maps, data.journal)
    )


def code_lines_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales line to the codes in effect when it was received (point-in-time join)."""
    data = Dataset(spark, data_dir)
    return map_edits.code_lines_as_of(data.sales, data.item_map, data.map_edits)


def uncoded_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items and sites that still need a code, ranked by descending gross amount."""
    data = Dataset(spark, data_dir)
    return coding.build_unmapped_worklist(data.sales, *data.maps)


def sheet_account_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose account in the till data differs from the item map."""
    data = Dataset(spark, data_dir)
    return coding.find_sheet_account_mismatches(data.sales, data.item_map)


def description_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct items that share a ledger description."""
    return coding.find_description_collisions(Dataset(spark, data_dir).journal)


def suggest_item_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each misspelt name to the closest mapped item by edit distance."""
    data = Dataset(spark, data_dir)
    return spelling.suggest_item_matches(data.sales, data.item_map, max_distance)


def cluster_item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item name to a cluster of similar spellings."""
    data = Dataset(spark, data_dir)
    return spelling.cluster_item_spellings(data.sales, data.item_map)


def suggest_gl_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a GL account for each item from its name."""
    data = Dataset(spark, data_dir)
    return modelling.suggest_and_score(
        data.sales, data.item_map, create_ledger(spark), BATCH_ID
    )
