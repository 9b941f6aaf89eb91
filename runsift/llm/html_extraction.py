"""Extract the main text of web pages using per-host wrapper induction.

1. Reduce each page to a *layout* by collapsing its repeated structures. Pages with the same host
   and layout are aggregated into one row, which shrinks skewed hosts before any shuffle.
2. Merge each host's layouts pairwise into a single wrapper. The merge order depends only on the
   layouts, so the result is independent of the number of tasks. Per-slot statistics across all
   pages then separate article content from boilerplate.
3. Read each page again and keep the text in the slots selected for its layout.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsift.llm.batches import Columns, map_batches, map_partitions
from runsift.llm.html_tokens import Page, tokenize
from runsift.llm.main_slots import SlotStats, main_slots, record_slots
from runsift.llm.wrappers import Term, fold_free_order, fold_repeats, generalise, parse
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

_HOST = r"lower(regexp_extract(coalesce(url, ''), '^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)'))"

# Minimum number of pages with identical text before it is treated as constant template text.
_MIN_PAGES_FOR_CONSTANT = 3

_MERGED_SCHEMA = (
    "host string, layout_id bigint, layout string, pages bigint, shares bigint, share bigint, "
    "places array<int>, wrapper string, wrapper_pages bigint, "
    "slots array<struct<pages bigint, chars bigint, link_chars bigint, "
    "contents array<bigint>, articles array<bigint>, in_record boolean>>"
)


def extract_main_text(pages: DataFrame, layouts_per_wrapper: int = 256) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with a blank line. Pages that are null, empty or have no article
    produce an empty string. Pages without a URL are grouped under one host. Every row is returned,
    including those with a null or duplicate id. Other columns are ignored.
    """
    selected_slots = infer_wrappers(pages, layouts_per_wrapper).select(
        "host", "layout_id", "main_slots"
    )
    blocks = map_partitions(
        _with_hosts(pages),
        _extract_text_blocks,
        "page_id bigint, url string, host string, layout string, "
        "slots array<int>, texts array<string>",
    ).withColumn("layout_id", xxhash64("layout"))
    main_texts_expr = "filter(texts, (_, n) -> array_contains(main_slots, slots[n]))"
    return (
        LookupTable.of(selected_slots)
        .join(blocks, ["host", "layout_id"], "left")
        .selectExpr("page_id", "url", rf"array_join({main_texts_expr}, '\n\n') AS text")
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def infer_wrappers(pages: DataFrame, layouts_per_wrapper: int = 256) -> DataFrame:
    """Infer each host's wrapper and select the slots that contain article text.

    Returns one row per ``host`` and ``layout_id`` with its ``pages`` count and ``main_slots``. One
    row per host also holds the serialised ``wrapper``. Each task aligns up to about
    ``layouts_per_wrapper`` layouts or partial wrappers at a time; this does not affect the slots.
    """
    page_stats = map_partitions(
        _with_hosts(pages).select("host", "html"),
        _compute_slot_stats,
        "host string, layout string, article bigint, "
        "slots array<struct<chars bigint, link_chars bigint, content bigint>>",
    )
    slot_stats = (
        page_stats.withColumn("layout_id", xxhash64("layout"))
        .select("*", posexplode("slots").alias("number", "slot"))
        .groupBy(
            "host",
            "layout_id",
            "number",
            expr("if(number = 0, layout, NULL) AS layout"),
        )
        .agg(
            count("*").alias("pages"),
            F.sum("slot.chars").alias("chars"),
            F.sum("slot.link_chars").alias("link_chars"),
            array(F.min("slot.content"), F.max("slot.content")).alias("contents"),
            array(F.min("article"), F.max("article")).alias("articles"),
        )
    )
    stats_struct = struct(
        "number", "pages", "chars", "link_chars", "contents", "articles"
    )
    layouts = checkpoint(
        slot_stats.groupBy("host", "layout_id").agg(
            F.max("layout").alias("layout"),
            F.max("pages").alias("pages"),
            sort_array(collect_list(stats_struct)).alias("slots"),
        )
    )
    shard_bits_expr = f"int(greatest(ceil(log2(count(*) / {layouts_per_wrapper})), 0))"
    shard_counts = LookupTable.of(
        layouts.groupBy("host").agg(
            expr(f"shiftleft(1L, {shard_bits_expr}) AS shares")
        ),
        most_shares="coalesce(max(shares), 1)",
    )
    fan_in = 2 ** max(layouts_per_wrapper.bit_length() - 1, 1)
    return map_batches(
        _with_host_stats(
            shard_counts.join(layouts, "host"),
            shard_counts.metrics["most_shares"],
            fan_in,
        ),
        _select_main_slots,
        "host string, layout_id bigint, pages bigint, main_slots array<bigint>, wrapper string",
    )


def _with_host_stats(layouts: DataFrame, max_shards: int, fan_in: int) -> DataFrame:
    """Replace each layout's ``slots`` statistics with host-level statistics.

    Each host is split into ``shares`` shards, whose wrappers are merged recursively like layouts,
    ``fan_in`` at a time, until one remains. Both numbers are powers of two, so each shard is one
    subtree of the merge in :func:`_merge_layouts_pairwise`.
    """
    schema = to_arrow_schema(StructType.fromDDL(_MERGED_SCHEMA))
    merged = checkpoint(
        layouts.withColumn("share", pmod("layout_id", "shares"))
        .groupBy("host", "share")
        .applyInArrow(lambda shard: _merge_layout_group(shard, schema), _MERGED_SCHEMA)
    )
    wrappers = merged.where("wrapper IS NOT NULL")
    host_stats = wrappers.where("shares = 1").select(
        "host", "share", "slots", "wrapper"
    )
    if max_shards > 1:
        partial_wrappers = wrappers.where("shares > 1").selectExpr(
            "host",
            "share AS layout_id",
            "wrapper AS layout",
            "wrapper_pages AS pages",
            "slots",
            f"greatest(shares DIV {fan_in}, 1) AS shares",
        )
        merged_stats = _with_host_stats(partial_wrappers, max_shards // fan_in, fan_in)
        host_stats = host_stats.union(
            merged_stats.select("host", "layout_id", "slots", "wrapper")
        )
    return (
        merged.withColumn("is_first", isnotnull("wrapper"))
        .drop("slots", "wrapper")
        .join(host_stats.hint("merge"), ["host", "share"])
        .selectExpr(
            "host",
            "layout_id",
            "layout",
            "pages",
            "transform(places, n -> slots[n]) AS slots",
            "if(is_first, wrapper, NULL) AS wrapper",
        )
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    cleaned_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "make_valid_utf8(coalesce(string(html), '')) AS html",
    )
    return cleaned_pages.withColumn("host", expr(_HOST))


def _infer_layout(tokens: tuple[str, ...]) -> tuple[str, list[list[int]]]:
    """Return a token stream's layout and the indices of the text blocks in each slot."""
    layout = fold_repeats(parse(tokens))
    return " ".join(layout.tokens()), [sorted(slot.sources) for slot in layout.texts()]


def _make_cached_page_parser() -> Callable[[str], tuple[Page, str, list[list[int]]]]:
    """Create a parser that caches layouts, since pages of one template share few token streams."""
    infer_layout_cached = lru_cache(maxsize=1024)(_infer_layout)

    def parse_page(html: str) -> tuple[Page, str, list[list[int]]]:
        page = tokenize(html)
        return page, *infer_layout_cached(tuple(page.tokens))

    return parse_page


def _compute_slot_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute the text length, link text length and checksum of each slot on each page.

    Articles are identified by a checksum of the headlines and the longest slot.
    """
    parse_page = _make_cached_page_parser()
    for batch in batches:
        layouts, article_hashes, stats = [], [], []
        for page, layout, slots in map(parse_page, batch["html"].to_pylist()):
            contents = [
                "\n".join([page.texts[n] for n in indices]) for indices in slots
            ]
            link_chars = [
                sum([page.link_chars[n] for n in indices]) for indices in slots
            ]
            checksums = [zlib.crc32(content.encode()) for content in contents]
            layouts.append(layout)
            stats.append(list(zip(map(len, contents), link_chars, checksums)))
            *_, longest_slot_crc = max(stats[-1], default=[0])
            article_hashes.append(
                zlib.crc32("".join(page.headlines).encode(), longest_slot_crc)
            )
        yield {
            "host": batch["host"],
            "layout": layouts,
            "article": article_hashes,
            "slots": stats,
        }


def _extract_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parse_page = _make_cached_page_parser()
    for batch in batches:
        columns = {"layout": [], "slots": [], "texts": []}
        for page, layout, slots in map(parse_page, batch["html"].to_pylist()):
            text_to_slot = {
                n: slot for slot, indices in enumerate(slots) for n in indices
            }
            columns["layout"].append(layout)
            columns["slots"].append([text_to_slot[n] for n in range(len(page.texts))])
            columns["texts"].append(page.texts)
        yield columns | {name: batch[name] for name in ("page_id", "url", "host")}


def _merge_layout_group(layouts: pa.Table, schema: pa.Schema) -> pa.Table:
    """Merge a shard's layouts into one wrapper, stored in the first output row.

    Returns one row per layout, with ``places`` mapping its slots to the wrapper's slot indices.
    """
    layouts = layouts.sort_by([("pages", "descending"), ("layout_id", "ascending")])
    stats, source_ranges, branches = [], [], {}
    for row in layouts.to_pylist():
        branches[row["layout_id"]] = row["pages"], parse(
            row["layout"].split(), len(stats)
        )
        source_ranges.append(range(len(stats), len(stats) + len(row["slots"])))
        stats += row["slots"]

    page_count, wrapper = _merge_layouts_pairwise(branches)
    merged_stats, source_to_slot, slots_in_records = [], {}, set(record_slots(wrapper))
    for slot_index, slot in enumerate(wrapper.texts()):
        merged_stats.append(
            _aggregate_slot_stats(
                [stats[n] for n in slot.sources], slot in slots_in_records
            )
        )
        source_to_slot |= dict.fromkeys(slot.sources, slot_index)

    slot_mappings = [[source_to_slot[n] for n in indices] for indices in source_ranges]
    null_padding = [None] * (len(slot_mappings) - 1)
    passthrough = ("host", "layout_id", "layout", "pages", "shares", "share")
    new_columns = {
        "places": slot_mappings,
        "wrapper": [" ".join(wrapper.tokens()), *null_padding],
        "wrapper_pages": [page_count, *null_padding],
        "slots": [merged_stats, *null_padding],
    }
    return pa.Table.from_pydict(
        {name: layouts[name] for name in passthrough} | new_columns, schema
    )


def _merge_layouts_pairwise(branches: dict[int, tuple[int, Term]]) -> tuple[int, Term]:
    """Recursively merge (page count, layout) pairs, partitioning on the lowest bit of their ids.

    At each level, the half with more pages is generalised to also match the other half.
    """
    if len(branches) == 1:
        return next(iter(branches.values()))
    halves = {}, {}
    for branch_id, branch in branches.items():
        halves[branch_id & 1][branch_id >> 1] = branch
    if not all(halves):
        return _merge_layouts_pairwise(halves[0] or halves[1])
    (sample_pages, sample), (wrapper_pages, wrapper) = sorted(
        map(_merge_layouts_pairwise, halves), key=lambda half: half[0]
    )
    generalise(wrapper, sample)
    return wrapper_pages + sample_pages, fold_free_order(wrapper)


def _aggregate_slot_stats(slot_stats: list[dict], in_record: bool) -> dict:
    merged_stats = {
        name: sum(stats[name] for stats in slot_stats)
        for name in ("pages", "chars", "link_chars")
    }
    for name in ("contents", "articles"):
        checksums = [checksum for stats in slot_stats for checksum in stats[name]]
        merged_stats[name] = [min(checksums), max(checksums)]
    return merged_stats | {"in_record": in_record}


def _select_main_slots(batch: pa.RecordBatch) -> Columns:
    selected_slots = [
        main_slots(
            parse(layout.split()),
            [_build_slot_stats(**stats) for stats in slots.as_py()],
        )
        for layout, slots in zip(batch["layout"].to_pylist(), batch["slots"])
    ]
    passthrough = {
        name: batch[name] for name in ("host", "layout_id", "pages", "wrapper")
    }
    return passthrough | {"main_slots": selected_slots}


def _build_slot_stats(
    pages: int,
    chars: int,
    link_chars: int,
    contents: list,
    articles: list,
    in_record: bool,
) -> SlotStats:
    is_constant = pages >= _MIN_PAGES_FOR_CONSTANT and len(set(contents)) == 1
    return SlotStats(
        chars / pages,
        link_chars / chars,
        is_constant and len(set(articles)) > 1,
        in_record,
    )
