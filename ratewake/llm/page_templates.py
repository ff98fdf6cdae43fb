"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of the host. Tokens generated by the
same part of a template share a vector and form an *equivalence class*. A class is *valid* if its
tags always appear in the same order and it nests with other classes without partially overlapping
them. The nested valid classes form the template, and all other text fills its *slots*.

Vectors are stored as fingerprints that support partial aggregation, so a host's pages never need
to be collected in one task. Neither does its full template: the few *common* classes are joined
to all of the host's pages, and each rare class is joined only to the pages that contain it.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ratewake.llm.frames import (
    Columns,
    OutputSchema,
    Store,
    map_texts,
    quoted_col,
    workspace,
)
from ratewake.llm.markup import parse_page
from ratewake.sources.scratch import materialize

_NUM_SALTS = 64
_BROADCAST_BYTES = 32 << 20
# Classes found on at least this fraction of a host's pages total at most 20 average pages of
# tokens. This threshold only affects the join strategy, not the result.
_COMMON_SHARE = 0.05
# Minimum pages needed to treat text as constant within an element's variable text, such as a fixed
# last paragraph. On fewer pages the repetition could be coincidental.
_PAGES_FOR_LOOSE_TEXT = 12
_PAGE_COLUMNS = (
    "sequence array<long>, tokens array<struct<token: long, times: int, first: int, "
    "text_in: long, chars: long, link_chars: long>>"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def deduce_templates(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 3,
    max_violations: float = 0.1,
) -> DataFrame:
    """Return a materialized DataFrame of each ``host`` and its valid template ``classes``.

    A host's common classes share one row, and each rare class has its own row.

    Each class has a ``class_id``, its enclosing ``parent`` class, the number of ``pages`` that
    contain it, ``occurrences``, ``is_common`` and ordered ``tokens``. Start tag tokens hold the
    ``chars`` and ``link_chars`` of the variable text directly inside the element. Text tokens
    reference that element in ``text_in`` and have an ``is_constant`` flag.

    All pages are used, with duplicates counted once. A class must contain markup and appear on at
    least ``min_pages`` pages, regardless of host size. ``max_violations`` is the fraction of its
    pages on which it may violate ordering or nesting. Pages without a host have no template.
    """
    pages = pages.select(
        extract_host(quoted_col(url_col)).alias("host"),
        quoted_col(html_col).alias("html"),
    )
    with workspace(pages.sparkSession) as store:
        valid_pages = pages.filter("host != '' AND html != ''")
        parsed = map_texts(
            valid_pages, {"html": col("html")}, ["host"], _PAGE_COLUMNS, _tokenize
        )
        parsed = parsed.withColumn("page", xxhash64("host", "sequence"))
        parsed = store(parsed.dropDuplicates(["page"]))
        candidates = store(_equivalence_classes(parsed, min_pages))

        tags = F.filter("tokens", lambda token: token["text_in"].isNull())
        tags = transform(tags, lambda tag: struct(tag["token"].alias("token")))
        class_tags = store(
            _group_classes(
                candidates, "class_id", "pages", "is_common", tags.alias("tokens")
            )
        )
        sequences = parsed.select("host", "page", "sequence")
        page_tags = parsed.select("host", "page", tags["token"].alias("tags"))
        schema = OutputSchema(
            "host string, class_id long, parent long, violations long"
        )
        validation_results = (
            attach_templates(sequences, class_tags, page_tags, store)
            .mapInArrow(
                lambda batches: map(schema.rows, map(_validate_classes, batches)),
                schema.spark,
            )
            .groupBy("host", "class_id")
            .agg(
                F.min("parent").alias("parent"), F.sum("violations").alias("violations")
            )
        )
        valid_classes = candidates.join(
            validation_results, ["host", "class_id"]
        ).filter(col("violations") <= max_violations * col("pages"))
        fields = "class_id", "parent", "pages", "occurrences", "is_common", "tokens"
        return materialize(
            _group_classes(_mark_constant_text(store(valid_classes)), *fields)
        )


def attach_templates(
    pages: DataFrame,
    templates: DataFrame,
    tags: DataFrame | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Left join each page to its host's common ``classes`` and its own ``rare_classes``.

    ``pages`` must have a ``host`` column and a ``page`` hash. ``tags`` lists each page's distinct
    tags under the same join keys. If omitted, tags are parsed from ``html`` for the hosts that
    have rare classes.
    """
    is_common = col("classes")[0]["is_common"]
    common = templates.filter(is_common)
    rare = templates.filter(~is_common)
    if rare.isEmpty():
        null_classes = lit(None).cast(templates.schema["classes"].dataType)
        return _attach_common(pages.withColumn("rare_classes", null_classes), common)
    if tags is None:
        pages_to_parse = pages.join(
            store(rare.select("host").distinct()), "host", "left_semi"
        )
        inputs = {"html": col("html")}
        tags = map_texts(
            pages_to_parse, inputs, ["host", "page"], "tags array<long>", _start_tags
        )
    # A page has all of a class's tokens or none, so use the first (a start tag) as the join key.
    rare_by_tag = rare.withColumn("tag", col("classes")[0]["tokens"][0]["token"])
    page_classes = store(
        tags.select("host", "page", explode("tags").alias("tag"))
        .join(
            broadcast(rare_by_tag) if _is_small(rare) else rare_by_tag.hint("merge"),
            ["host", "tag"],
        )
        .groupBy("host", "page")
        .agg(collect_set(col("classes")[0]).alias("classes"))
    )
    rare_by_page = page_classes.withColumnRenamed("classes", "rare_classes")
    rare_by_page = (
        broadcast(rare_by_page)
        if _is_small(page_classes)
        else rare_by_page.hint("merge")
    )
    return _attach_common(pages.join(rare_by_page, ["host", "page"], "left"), common)


def _attach_common(pages: DataFrame, common: DataFrame) -> DataFrame:
    """Broadcast join common classes if small; otherwise salt the join key to handle host skew."""
    if _is_small(common):
        return pages.join(broadcast(common), "host", "left")
    replicated = common.withColumn(
        "salt", explode(F.sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    salted = pages.withColumn("salt", pmod("page", lit(_NUM_SALTS)).cast("int"))
    return salted.join(replicated, ["host", "salt"], "left").drop("salt")


def _is_small(templates: DataFrame) -> bool:
    num_tokens = aggregate("classes", lit(0), lambda acc, x: acc + F.size(x["tokens"]))
    return (
        templates.agg(F.sum(64 * num_tokens + length("host"))).first()[0] or 0
    ) <= _BROADCAST_BYTES


def _group_classes(classes: DataFrame, *fields: str | Column) -> DataFrame:
    """Collect ``fields`` into ``classes``, with one row per host if common and per class if rare."""
    group_key = when(~col("is_common"), col("class_id")).alias("bundle")
    members = sort_array(collect_list(struct(*fields))).alias("classes")
    return classes.groupBy("host", group_key).agg(members).drop("bundle")


def _mark_constant_text(classes: DataFrame) -> DataFrame:
    """Flag constant text and subtract it from its parent element's character counts."""
    keys = [name for name in classes.columns if name != "tokens"]
    tokens = classes.select(*keys, inline("tokens"))
    parent_tags = tokens.filter("text_in IS NULL").select(
        "host", col("token").alias("text_in"), col("class_id").alias("holder")
    )
    is_constant = (col("holder") == col("class_id")) | (
        col("pages") >= _PAGES_FOR_LOOSE_TEXT
    )
    constant_totals = (
        tokens.join(parent_tags, ["host", "text_in"])
        .filter(is_constant)
        .withColumn("token", explode(array("token", "text_in")))
        .groupBy("host", "token")
        .agg(
            F.sum("chars").alias("fixed_chars"),
            F.sum("link_chars").alias("fixed_links"),
        )
    )
    member = struct(
        "place",
        "token",
        "text_in",
        (col("chars") - zeroifnull("fixed_chars")).alias("chars"),
        (col("link_chars") - zeroifnull("fixed_links")).alias("link_chars"),
        expr("text_in IS NOT NULL AND fixed_chars IS NOT NULL").alias("is_constant"),
    )
    members = sort_array(collect_list(member)).alias("tokens")
    return (
        tokens.join(constant_totals, ["host", "token"], "left")
        .groupBy(*keys)
        .agg(members)
    )


def _start_tags(batch: pa.RecordBatch) -> Columns:
    pages = map(parse_page, batch["html"].to_pylist())
    return {
        "tags": [list({element.path for element in page.elements}) for page in pages]
    }


def _tokenize(batch: pa.RecordBatch) -> Columns:
    sequences, summaries = [], []
    for html in batch["html"].to_pylist():
        page = parse_page(html)
        token_stats = {}
        for position, token in enumerate(page.tokens):
            token_stats.setdefault(token, [token, 0, position, None, 0, 0])[1] += 1
        for block in page.blocks:
            token_stats[block.token][3] = block.element.path
            for entry in (token_stats[block.token], token_stats[block.element.path]):
                entry[4] += len(block.text)
                entry[5] += block.link_chars
        sequences.append(page.tokens)
        summaries.append(list(map(tuple, token_stats.values())))
    return {"sequence": sequences, "tokens": summaries}


def _equivalence_classes(parsed: DataFrame, min_pages: int) -> DataFrame:
    vectors = (
        parsed.select("host", "page", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "times")).alias("class_id"),
            F.count("*").alias("pages"),
            F.sum("times").alias("occurrences"),
            F.sum("first").alias("place"),
            F.max("text_in").alias("text_in"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
        .filter(col("pages") >= min_pages)
        .join(parsed.groupBy("host").count(), "host")
        .withColumn("is_common", col("pages") >= _COMMON_SHARE * col("count"))
    )
    member = struct("place", "token", "text_in", "chars", "link_chars")
    return (
        vectors.groupBy("host", "class_id", "pages", "occurrences", "is_common")
        .agg(sort_array(collect_list(member)).alias("tokens"))
        .filter(exists("tokens", lambda token: token["text_in"].isNull()))
    )


def _validate_classes(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the parent and the count of pages violating order or nesting, per host and class."""
    index_by_host = {}
    parents = {}
    violations = Counter()
    for row, host in enumerate(batch["host"].to_pylist()):
        if host not in index_by_host:
            index_by_host[host] = _index_class_members(batch["classes"][row].as_py())
        rare_index = _index_class_members(batch["rare_classes"][row].as_py())
        token_index = (
            index_by_host[host] | rare_index if rare_index else index_by_host[host]
        )
        sequence = batch["sequence"][row].values.to_numpy().tolist()
        nesting, invalid_classes = infer_nesting(
            filter(None, map(token_index.get, sequence))
        )
        violations.update((host, class_id) for class_id in invalid_classes)
        for class_id in nesting.keys() | invalid_classes:
            parents.setdefault((host, class_id), set()).add(nesting.get(class_id))
    for (host, class_id), parent_ids in parents.items():
        parent = min(parent_ids - {None}, default=None)
        count = violations[host, class_id]
        yield {
            "host": host,
            "class_id": class_id,
            "parent": parent,
            "violations": count,
        }


def _index_class_members(
    classes: list[dict] | None,
) -> dict[int, tuple[int, int, int, int]]:
    return {
        tag["token"]: (
            eq_class["class_id"],
            eq_class["pages"],
            rank,
            len(eq_class["tokens"]),
        )
        for eq_class in classes or ()
        for rank, tag in enumerate(eq_class["tokens"])
    }


def infer_nesting(
    members: Iterable[tuple[int, int, int, int]],
) -> tuple[dict[int, int | None], set[int]]:
    """Return each class's parent on a page, and the classes that violate ordering or nesting.

    ``members`` are the page's tags as (class id, page count, rank within the class, class size).
    When two classes partially overlap, the one that appears on fewer pages is marked invalid.
    """
    parents, invalid_classes = {}, set()
    open_classes: dict[int, tuple[int, int]] = {}
    for class_id, num_pages, rank, size in members:
        if class_id in invalid_classes:
            continue
        in_order = rank == open_classes.get(class_id, (0,))[0]
        if in_order and rank == 0:
            parents.setdefault(class_id, next(reversed(open_classes), None))
        while (
            in_order
            and rank
            and (innermost := next(reversed(open_classes))) != class_id
        ):
            if in_order := open_classes[innermost][1] <= num_pages:
                invalid_classes.add(open_classes.popitem()[0])
        if not in_order:
            invalid_classes.add(class_id)
        if in_order and rank + 1 < size:
            open_classes[class_id] = (rank + 1, num_pages)
        else:
            open_classes.pop(class_id, None)
    return parents, invalid_classes | open_classes.keys()
