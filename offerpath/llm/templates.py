"""Extract the main text of web pages by inferring each host's template.

A token's *occurrence vector* holds its count on each page of a host. Tokens generated by the same
part of a template share a vector and form an *equivalence class*. A class is *valid* if its tokens
always appear in the same order and it is fully nested in one slot of each enclosing class. The
large, frequent and valid classes make up the template, and the gaps between their tokens are the
slots. The method follows Arasu and Garcia-Molina (2003).

A page's *layout* is the set of containers that hold its text. If some are too rare to be in the
host's template, a separate template is inferred in the same way from the pages with that layout.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from offerpath.llm.arrays import slice_by_text_bytes
from offerpath.llm.frames import store
from offerpath.llm.markup import TokenKind, Token, tokenize_page
from offerpath.llm.tasks import Batches, map_batches, make_arrow_udf
from offerpath.operators.joins import lookup
from offerpath.workspace import release

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# An element counts as its parent's main content if it exceeds this fraction of the slot text.
_MAIN_TEXT_FRACTION = 0.6

# Grouping key for template inference. Host-level groups use the layout _ANY_LAYOUT.
_GROUP_KEY = ("host", "layout")
_ANY_LAYOUT = -1

# Root containers shared by all layouts.
_ROOT_TOKEN_NAMES = frozenset(
    token.name for page in ("<html><body>", "<body>") for token in tokenize_page(page)
)


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for including an equivalence class in a template.

    A class must appear on at least ``min_pages`` pages and on ``min_share`` of the pages of its
    host or layout. Its order and nesting must match on ``min_valid_share`` of the pages that
    contain it, which tolerates a few malformed pages. ``min_share`` also bounds the template size
    relative to the average page size.
    """

    min_pages: int = 5
    min_share: float = 0.5
    min_valid_share: float = 0.9


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    selected_df = pages.select(col("page_id").cast("long"), "url", "html", host)
    return selected_df.toDF("page_id", "url", "html", "host")


def _find_text_containers(tokens: list[Token]) -> dict[int, int]:
    """Map each text token's index to the index of its container.

    The container is the enclosing article if there is one, else the innermost container, else -1.
    """
    containers, stack = {}, [-1]
    for idx, token in enumerate(tokens):
        if token.kind == TokenKind.END:
            stack.pop()
        elif token.kind < TokenKind.END:
            in_article = stack[-1] >= 0 and tokens[stack[-1]].kind == TokenKind.ARTICLE
            stack.append(
                stack[-1] if in_article or token.kind == TokenKind.TEXT_BLOCK else idx
            )
        elif token.text:
            containers[idx] = stack[-1]
    return containers


def _container_names(tokens: list[Token]) -> list[int]:
    """Return the sorted, distinct names of the text containers inside the body."""
    return sorted(
        {tokens[idx].name for idx in _find_text_containers(tokens).values() if idx >= 0}
        - _ROOT_TOKEN_NAMES
    )


def _hash_layout(containers: list[int]) -> int:
    return xxhash.xxh3_64_intdigest(repr(containers).encode()) >> 1


def _outline_pages(batches: Batches) -> Iterator[dict]:
    """Yield each page's tokens without their text, plus token counts for the occurrence vectors."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["html"]):
            pages = [tokenize_page(page) for page in batch["html"][chunk].to_pylist()]
            token_counts = (
                Counter((t.name, t.kind <= TokenKind.END) for t in page)
                for page in pages
            )
            containers = [_container_names(page) for page in pages]
            yield {
                "host": batch["host"][chunk],
                "layout": [_hash_layout(names) for names in containers],
                "containers": containers,
                "page_hash": batch["page_hash"][chunk],
                "names": [[token.name for token in page] for page in pages],
                "kinds": [[int(token.kind) for token in page] for page in pages],
                "weights": [[token.weight for token in page] for page in pages],
                "counts": [
                    [(*token, count) for token, count in counts.items()]
                    for counts in token_counts
                ],
            }


_OUTLINE_SCHEMA = (
    "host string, layout long, containers array<long>, page_hash int, "
    "names array<long>, kinds array<int>, weights array<int>, "
    "counts array<struct<name: long, is_tag: boolean, times: long>>"
)


def _find_equivalence_classes(
    outlines_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each group's large, frequent ``classes`` in descending order of page count and size.

    Each occurrence vector is reduced to its dot product with the page hashes, so no task has to
    process a whole host. Classes without a tag are dropped: they are text quoted across pages,
    not part of the template.
    """
    vectors_df = (
        outlines_df.select(*_GROUP_KEY, "page_hash", inline("counts"))
        .groupBy(*_GROUP_KEY, "name", "is_tag")
        .agg(
            F.count("*").alias("pages"), expr("sum(times * page_hash)").alias("vector")
        )
        .where(col("pages") >= settings.min_pages)
    )
    page_counts_df = (
        outlines_df.where(size("kinds") > 0)
        .groupBy(*_GROUP_KEY)
        .agg(F.count("*").alias("in_all"))
    )
    classes_df = (
        lookup(vectors_df, page_counts_df, _GROUP_KEY)
        .where(col("pages") >= settings.min_share * col("in_all"))
        .groupBy(*_GROUP_KEY, "pages", "vector")
        .agg(
            sort_array(collect_list("name")).alias("names"),
            F.max("is_tag").alias("has_tag"),
        )
        .where(col("has_tag") & (size("names") > 1))
    )
    class_struct = struct("pages", size("names").alias("size"), "names")
    sorted_classes = sort_array(collect_list(class_struct), False)
    return classes_df.groupBy(*_GROUP_KEY).agg(sorted_classes.alias("classes"))


def nest_classes(
    names: Sequence[int], classes: Sequence[Collection[int]]
) -> Iterator[tuple[list[int], int]]:
    """Yield each valid class on a page as its ordered tokens and the token preceding its slot.

    Classes are placed in the given order, highest ranked first. A class must repeat its tokens in
    a consistent order, and each occurrence must lie within a single slot. For a class outside any
    slot, the preceding token is 0.
    """
    slots = [-1] * len(names)
    for members in classes:
        indices = [idx for idx, name in enumerate(names) if name in members]
        occurrences = [
            indices[i : i + len(members)] for i in range(0, len(indices), len(members))
        ]
        orders = {tuple(names[idx] for idx in occurrence) for occurrence in occurrences}
        if len(orders) != 1 or any(
            len({slots[idx] for idx in occurrence}) > 1 for occurrence in occurrences
        ):
            continue
        first_slot = slots[indices[0]]
        yield list(orders.pop()), names[first_slot] if first_slot >= 0 else 0
        for occurrence in occurrences:
            parent_slot = slots[occurrence[0]]
            for start, end in zip(occurrence, occurrence[1:]):
                slots[start:end] = [
                    start if slot == parent_slot else slot for slot in slots[start:end]
                ]


def _find_element_ends(kinds: Sequence[int]) -> dict[int, int]:
    """Map each element's start index to its end index."""
    ends, stack = {}, []
    for idx, kind in enumerate(kinds):
        if kind < TokenKind.END:
            stack.append(idx)
        elif kind == TokenKind.END:
            ends[stack.pop()] = idx
    return ends


def _validate_classes(batches: Batches) -> Iterator[dict]:
    """Per batch, count pages that agree on a class's order and slot, and sum its tags' slot text."""
    for batch in batches:
        page_counts = Counter()
        slot_chars = defaultdict(int)
        for offset in range(0, len(batch), 256):
            for page in batch[offset : offset + 256].to_pylist():
                names, classes = page["names"], page["classes"]
                group = (page["host"], page["layout"])
                support = {
                    name: eq_class["pages"]
                    for eq_class in classes
                    for name in eq_class["names"]
                }
                weights = (
                    w * (name not in support) for name, w in zip(names, page["weights"])
                )
                prefix_sums = list(accumulate(weights))
                ends = _find_element_ends(page["kinds"])
                element_chars = {
                    names[start]: prefix_sums[end] - prefix_sums[start]
                    for start, end in ends.items()
                }
                for order, after in nest_classes(
                    names, [set(eq_class["names"]) for eq_class in classes]
                ):
                    for position, name in enumerate(order):
                        key = (*group, name, min(order), position, after, support[name])
                        page_counts[key] += 1
                        slot_chars[key] += element_chars.get(name, 0)
        key_columns = zip(
            (*_GROUP_KEY, "name", "class_id", "position", "after", "pages"),
            zip(*page_counts),
        )
        yield dict(
            key_columns,
            agreeing=list(page_counts.values()),
            slot_chars=list(slot_chars.values()),
        )


_VALIDATION_SCHEMA = (
    "host string, layout long, name long, class_id long, position int, after long, pages long, "
    "agreeing long, slot_chars long"
)


def _infer_group_templates(
    outlines_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    classes_df = store(_find_equivalence_classes(outlines_df, settings))
    tokens_df = outlines_df.select(*_GROUP_KEY, "names", "kinds", "weights")
    templates_df = store(
        map_batches(
            lookup(tokens_df, classes_df, _GROUP_KEY, "inner"),
            _validate_classes,
            _VALIDATION_SCHEMA,
        )
        .groupBy(*_GROUP_KEY, "name", "class_id", "position", "after", "pages")
        .agg(
            F.sum("agreeing").alias("agreeing"), F.sum("slot_chars").alias("slot_chars")
        )
        .where(col("agreeing") >= max(settings.min_valid_share, 0.51) * col("pages"))
        .drop("agreeing")
    )
    release(classes_df)
    return templates_df


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer each host's template from all of its pages and return one row per template token.

    Host-level rows have ``layout`` -1. Each layout they don't cover gets its own template, and the
    host template is then re-inferred from the remaining pages so its weights reflect only their
    text. Each token ``name`` has a ``position`` in its class, and ``after`` is the token preceding
    the class's slot. ``slot_chars`` is the total amount of variable text inside the element that
    the token opens.
    """
    with_host_df = _with_host(pages).where(col("host").isNotNull())
    hashed_df = with_host_df.select("host", "html", F.hash("html").alias("page_hash"))
    outlines_df = store(map_batches(hashed_df, _outline_pages, _OUTLINE_SCHEMA))
    templates_df = host_templates_df = _infer_group_templates(
        outlines_df.withColumn("layout", lit(_ANY_LAYOUT).cast("long")), settings
    )
    containers_df = outlines_df.select(*_GROUP_KEY, explode("containers").alias("name"))
    frequent_df = (
        containers_df.groupBy(*_GROUP_KEY, "name")
        .count()
        .where(col("count") >= settings.min_pages)
    )
    unmatched_df = lookup(
        frequent_df,
        host_templates_df.select("host", "name"),
        ["host", "name"],
        "left_anti",
    )
    uncovered_layouts_df = store(unmatched_df.select(*_GROUP_KEY).distinct())
    if not uncovered_layouts_df.isEmpty():
        multi_layout_df = lookup(
            outlines_df,
            uncovered_layouts_df.select("host").distinct(),
            ["host"],
            "left_semi",
        )
        flagged_df = lookup(
            multi_layout_df,
            uncovered_layouts_df.withColumn("own", col("layout")),
            _GROUP_KEY,
        )
        regrouped_df = flagged_df.withColumn(
            "layout", coalesce("own", lit(_ANY_LAYOUT))
        )
        refined_df = _infer_group_templates(regrouped_df, settings)
        templates_df = store(
            lookup(host_templates_df, refined_df, _GROUP_KEY, "left_anti").unionByName(
                refined_df
            )
        )
        release(host_templates_df, refined_df)
    release(outlines_df, uncovered_layouts_df)
    return templates_df


def _find_main_region(
    tokens: list[Token], weights: Mapping[int, int], containers: Mapping[int, int]
) -> tuple[int, int]:
    """Return the start and end token indices of the page's main content.

    Descend into the container with most of the slot text, stopping at an article. If no article is
    reached, use the outermost container on that path that directly contains text. ``weights`` maps
    each element's start index to its amount of slot text. ``containers`` is the output of
    `_find_text_containers`, filtered to variable text.
    """
    ends = _find_element_ends([token.kind for token in tokens])
    name_counts = Counter(token.name for token in tokens)
    region = (0, len(tokens))
    parent_weight = max(weights.values(), default=0)
    for start in sorted(ends):
        token, weight = tokens[start], weights.get(start, 0)
        is_candidate = (
            start < region[1]
            and token.kind <= TokenKind.ARTICLE
            and name_counts[token.name] == 1
        )
        if is_candidate and weight > _MAIN_TEXT_FRACTION * parent_weight:
            region = (start, ends[start])
            parent_weight = weight
            if token.kind == TokenKind.ARTICLE:
                return region
    start, end = region
    ends[-1] = len(tokens)
    enclosing_regions = [
        (container, ends[container])
        for idx, container in containers.items()
        if container < start and ends[container] >= end
        if idx > start or tokens[idx].kind != TokenKind.HEADLINE
    ]
    return min(enclosing_regions, default=region)


def extract_main_text(
    tokens: list[Token],
    template: Mapping[int, int],
    fallback: Mapping[int, int] | None = None,
) -> str:
    """Return the slot text of a page's main region, prefixed by any headline that precedes it.

    ``template`` maps each template token to its ``slot_chars``. If it includes none of the
    containers of the page's variable text, the region is located from that text instead. If no
    text remains, e.g. when all of a host's pages are duplicates, retry with ``fallback`` and then
    without a template.
    """
    variable_weights = [token.weight * (token.name not in template) for token in tokens]
    containers = {
        idx: container
        for idx, container in _find_text_containers(tokens).items()
        if variable_weights[idx]
    }
    container_names = {
        tokens[idx].name for idx in containers.values() if idx >= 0
    } - _ROOT_TOKEN_NAMES
    if any(name in template for name in container_names):
        weights = {idx: template.get(token.name, 0) for idx, token in enumerate(tokens)}
    else:
        prefix_sums = list(accumulate(variable_weights))
        ends = _find_element_ends([token.kind for token in tokens])
        weights = {
            start: prefix_sums[end] - prefix_sums[start] for start, end in ends.items()
        }
        weights[-1] = sum(prefix_sums[-1:])
    start, end = _find_main_region(tokens, weights, containers)
    slot_texts = [
        token.text
        for idx, token in enumerate(tokens[:end])
        if token.text and token.name not in template
        if idx >= start or token.kind == TokenKind.HEADLINE
    ]
    return (
        "\n".join(slot_texts)
        if slot_texts or not template
        else extract_main_text(tokens, fallback or {})
    )


def _extract_page_text(
    page: str | None, of_host: list | None, of_layout: list | None
) -> str:
    tokens = tokenize_page(page)
    host_template = dict(of_host or ())
    if not of_layout:
        return extract_main_text(tokens, host_template)
    return extract_main_text(
        tokens, dict.fromkeys(host_template, 0) | dict(of_layout), host_template
    )


def _hash_page_layouts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_hash_layout(_container_names(tokenize_page(page.as_py()))) for page in pages],
        pa.int64(),
    )


def _extract_pages(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["html"]):
            columns = (
                batch[name][chunk].to_pylist()
                for name in ("html", "of_host", "of_layout")
            )
            texts = list(map(_extract_page_text, *columns))
            yield {
                "page_id": batch["page_id"][chunk],
                "url": batch["url"][chunk],
                "text": texts,
            }


def extract_articles(
    pages: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each page's full ``html``, with one line per block.

    ``templates_df`` is the output of `infer_templates` and is inferred from ``pages`` by default.
    Template boilerplate is removed, along with slots outside the main region and slots marked up
    as menus, ads, comments or similar. Character references are decoded and whitespace is
    collapsed.

    Null ``html`` produces empty text. Pages with no host, or whose host has too few pages, are
    processed without a template. Each input row produces one output row, including duplicates and
    rows with a null ID. The output contains only ``page_id``, ``url`` and ``text``.
    """
    templates_df = infer_templates(pages) if templates_df is None else templates_df
    template_map = map_from_entries(collect_list(struct("name", "slot_chars")))
    by_group_df = store(
        templates_df.groupBy(*_GROUP_KEY).agg(template_map.alias("of_layout"))
    )
    by_host_df = (
        by_group_df.where(col("layout") == _ANY_LAYOUT)
        .drop("layout")
        .toDF("host", "of_host")
    )
    by_layout_df = by_group_df.where(col("layout") != _ANY_LAYOUT)
    joined_df = lookup(_with_host(pages), by_host_df, ["host"])
    if by_layout_df.isEmpty():
        joined_df = joined_df.withColumn("of_layout", lit(None).cast("map<long, long>"))
    else:
        # Computing a page's layout needs an extra parse, so only do it for multi-layout hosts.
        multi_layout_hosts_df = by_layout_df.select(
            "host", lit(True).alias("is_mixed")
        ).distinct()
        layout = make_arrow_udf(_hash_page_layouts, "long")(
            when(col("is_mixed"), col("html"))
        )
        with_layout_df = lookup(joined_df, multi_layout_hosts_df, ["host"]).withColumn(
            "layout", layout
        )
        joined_df = lookup(with_layout_df, by_layout_df, _GROUP_KEY)
    return map_batches(
        joined_df, _extract_pages, "page_id long, url string, text string"
    )
