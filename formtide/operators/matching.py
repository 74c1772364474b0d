"""Entity resolution for contact records, without pairwise comparisons.

Each rule generates match keys, and contacts that share a key are clustered. Contacts match on:

* the same email address, if all names using it share a token (which excludes placeholders);
* the same address, distinctive handle or phone number, and first names at most one typo apart;
* the same full name, and addresses or phone numbers at most one typo apart;
* the same address, and phone numbers at most one typo apart.

The cost is linear in the number of contacts, regardless of how many share an attribute value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from formtide.functions.contacts import (
    build_fuzzy_email_key,
    extract_distinctive_handle,
    tokenize_name,
    normalize_phone,
    typo_variants,
)
from formtide.operators.graphs import cluster_by_shared_keys
from formtide.operators.skew import SkewProfile, salted_join
from formtide.workspace import materialize

_MATCH_ATTRIBUTES = ("first_name", "full_name", "address", "handle", "number")

# Each rule pairs an attribute that must match exactly with one that may differ by a typo.
_MATCH_RULES = (
    ("address", "first_name"),
    ("handle", "first_name"),
    ("number", "first_name"),
    ("full_name", "address"),
    ("full_name", "number"),
    ("address", "number"),
)


def match_people(records: DataFrame, label: Column) -> DataFrame:
    """Add ``person_id`` and ``person_records`` to distinct records with name, email and phone.

    ``label`` must uniquely identify a record. ``person_id`` is the minimum label in each cluster.
    """
    normalized = materialize(
        _with_match_attributes(records.withColumn("_label", label))
    )
    contacts = normalized.groupBy("contact", *_MATCH_ATTRIBUTES).agg(
        F.min("_label").alias("_label"), count("*").alias("records")
    )
    # The generated node IDs are nondeterministic, so materialize them to keep them stable.
    contacts = materialize(contacts.withColumn("node", monotonically_increasing_id()))
    match_keys = _build_attribute_pair_keys(contacts).unionByName(
        _build_personal_address_keys(contacts)
    )
    members = materialize(
        contacts.join(cluster_by_shared_keys(match_keys), "node", "left").select(
            "contact", coalesce("cluster", "node").alias("cluster"), "_label", "records"
        )
    )
    people = members.groupBy("cluster").agg(
        F.min("_label").alias("person_id"), F.sum("records").alias("person_records")
    )
    person_lookup = salted_join(
        members.select("contact", "cluster"), people, "cluster", identity="contact"
    )
    matched = salted_join(normalized, person_lookup, "contact", identity="_label")
    return matched.select(*records.columns, "person_id", "person_records")


def _with_match_attributes(records: DataFrame) -> DataFrame:
    """Add the normalized match attributes and their hash, ``contact``.

    A name alone is not enough to match on, so a record with neither an address nor a phone number
    is hashed by its unique label instead.
    """
    tokens = col("_words")
    attributes = {
        "first_name": get(tokens, 0),
        "full_name": when(size(tokens) > 1, array_join(sort_array(tokens), " ")),
        "address": build_fuzzy_email_key(col("email")),
        "handle": extract_distinctive_handle(col("email")),
        "number": normalize_phone(col("phone")),
    }
    has_contact_info = coalesce("address", "number").isNotNull()
    hash_input = when(has_contact_info, to_json(struct(*_MATCH_ATTRIBUTES))).otherwise(
        col("_label")
    )
    return (
        records.withColumn("_words", tokenize_name(col("name")))
        .withColumns(attributes)
        .withColumn("contact", unhex(md5(hash_input)))
        .drop("_words")
    )


def _build_attribute_pair_keys(contacts: DataFrame) -> DataFrame:
    """Build match keys from an exact blocking key (``stem``) and a fuzzy attribute's variants.

    Most blocks contain a single distinct value, in which case no typo variants are generated.
    """

    def build_candidate(exact_col: str, fuzzy_col: str) -> Column:
        blocking_key = concat(lit(f"{exact_col}/{fuzzy_col}/"), exact_col)
        return struct(blocking_key.alias("stem"), col(fuzzy_col).alias("text"))

    candidate_array = array(
        *(
            build_candidate(exact_col, fuzzy_col)
            for exact_col, fuzzy_col in _MATCH_RULES
        )
    )
    candidates = contacts.select("node", inline(candidate_array)).dropna()
    has_multiple_values = F.min(xxhash64("text")) < F.max(xxhash64("text"))
    shared_blocks = (
        candidates.groupBy("stem")
        .agg(count("*").alias("claims"), has_multiple_values.alias("varies"))
        .where(col("claims") > 1)
    )
    variants = when(col("varies"), typo_variants(col("text"))).otherwise(array("text"))
    return (
        salted_join(candidates, shared_blocks, "stem", identity="node")
        .select("node", "stem", explode(variants).alias("spelling"))
        .select("node", concat_ws("/", "stem", "spelling").alias("key"))
    )


def _build_personal_address_keys(contacts: DataFrame) -> DataFrame:
    """Use the address alone as a match key, unless its names have no token in common.

    Token comparison tolerates typos and ignores initials.
    """
    with_address = contacts.where(col("address").isNotNull())
    name = coalesce("full_name", "first_name").alias("name")
    names = materialize(with_address.select("address", name).dropna().distinct())
    shared_addresses = materialize(
        _find_shared_addresses(names).withColumn("is_shared", lit(True))
    )
    flagged = salted_join(
        with_address, shared_addresses, "address", identity="node", how="left"
    )
    return flagged.where(col("is_shared").isNull()).select(
        "node", col("address").alias("key")
    )


def _find_shared_addresses(names: DataFrame) -> DataFrame:
    """Return the addresses that have multiple names and no token variant common to all of them.

    A name has roughly one variant per character, so variants are never exploded into rows. They
    are generated and intersected one name at a time. Hot addresses are first reduced per salt
    bucket, and the partial results are then intersected.
    """
    skew = SkewProfile.measure(names, ["address"], ["name"])
    multi_name_addresses = (
        names.groupBy("address").count().where(col("count") > 1).select("address")
    )
    intersections = (
        skew.with_one_salt(materialize(skew.join(names, multi_name_addresses)))
        .groupBy(*skew.salted_keys)
        .agg(collect_list("name").alias("names"))
        .select(
            "address", _intersect_all(col("names"), _name_word_variants).alias("common")
        )
    )
    if skew.marks is not None:
        partials = intersections.groupBy("address").agg(
            collect_list("common").alias("pieces")
        )
        intersections = partials.withColumn(
            "common", _intersect_all(col("pieces"), lambda x: x)
        )
    return intersections.where(size("common") == 0).select("address")


def _name_word_variants(name: Column) -> Column:
    tokens = F.filter(split(name, " "), lambda token: length(token) > 1)
    return flatten(transform(tokens, typo_variants))


def _intersect_all(items: Column, to_array: Callable[[Column], Column]) -> Column:
    """Intersect ``to_array(item)`` over a non-empty array, short-circuiting on an empty result."""

    def intersect(acc: Column, item: Column) -> Column:
        intersection = array_intersect(to_array(item), acc)
        return when(size(acc) > 0, intersection).otherwise(acc)

    return aggregate(F.slice(items, 2, size(items)), to_array(items[0]), intersect)
