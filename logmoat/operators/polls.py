"""Process, connection and autorun events derived from host collector polls.

Each poll is kept as a single row with array columns for as long as possible. Polls are linked by
ID only, so no task ever holds all of a host's entries. Entries are looked up by binary search
before a poll is exploded, so a poll with ``n`` entries costs ``O(n log n)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.redaction import truncate_command, mask_secrets
from logmoat.functions.text import contains_any, null_if_empty, or_default
from logmoat.primitives.columns import compute_once
from logmoat.primitives.lookup import estimate_key_counts, join_salted
from logmoat.primitives.ordering import with_preceding_aggregates
from logmoat.sources.security_events import SYSTEM_ACCOUNT

# Autorun commands containing any of these substrings are flagged as suspicious.
SUSPICIOUS_AUTORUN_WORDS = ("\\appdata\\", "\\temp\\", "powershell", "wscript")
UNKNOWN_PROCESS = "unknown"
UNBOUND_ADDRESS = "0.0.0.0:0"


def _filter_by_collector(
    polls: DataFrame, collector: str, entries_column: str
) -> DataFrame:
    filtered = polls.filter(F.col("collector") == collector)
    return filtered.select(
        "poll_id", "host", F.col("polled_at").alias("ts"), entries_column
    )


def _build_process_snapshots(polls: DataFrame, *fields: str) -> DataFrame:
    """Sort and deduplicate each process poll's entries by PID, keeping the last, and add ``pids``.

    Each entry contains its PID and the given ``fields``; the other fields are never read.
    """

    def with_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["pid"].alias("pid"), index.alias("index"), entry.alias("entry")
        )

    def is_last_for_pid(item: Column, index: Column) -> Column:
        next_pid = F.get("by_pid", index + 1)["pid"]
        return item["pid"].isNotNull() & ~item["pid"].eqNullSafe(next_pid)

    entries = F.arrays_zip(*[f"processes.{name}" for name in ("pid", *fields)])
    df = _filter_by_collector(polls, "process", "processes")
    df = compute_once(df, "by_pid", F.sort_array(F.transform(entries, with_sort_key)))
    df = compute_once(df, "processes", F.filter("by_pid", is_last_for_pid)["entry"])
    return compute_once(df.drop("by_pid"), "pids", F.col("processes.pid"))


def _normalize_name(name: Column) -> Column:
    return F.lower(or_default(name, ""))


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: Spark assumes one element per array and underestimates poll size."""
    return df.hint("merge")


def _get_previous_polls(polls: DataFrame, contents: DataFrame) -> DataFrame:
    """Map each ``poll_id`` to the ``contents`` of the host's previous poll; omit first polls."""
    links = with_preceding_aggregates(
        polls.select("poll_id", "host", "ts"),
        ["host"],
        ["ts", "poll_id"],
        maxima={"previous": F.struct("ts", "poll_id")},
    ).select("poll_id", F.col("previous.poll_id").alias("previous_id"))
    previous = contents.withColumnRenamed("poll_id", "previous_id")
    return links.join(_prevent_broadcast(previous), "previous_id")


def find_new_processes(polls: DataFrame) -> DataFrame:
    """Return processes absent from the host's previous snapshot. A reused PID counts as new."""
    process_keys = _build_process_snapshots(polls, "create_time").selectExpr(
        "poll_id", "pids AS old_pids", "processes.create_time AS old_create_times"
    )
    previous = _get_previous_polls(
        _filter_by_collector(polls, "process", "processes"), process_keys
    )
    current = _build_process_snapshots(
        polls, "ppid", "name", "exe", "cmdline", "username", "create_time"
    )

    def is_new(entry: Column) -> Column:
        def is_same_process(index: Column) -> Column:
            old_create_time = F.get("old_create_times", index)
            return index.isNotNull() & entry["create_time"].eqNullSafe(old_create_time)

        return ~F.exists(
            F.array(_binary_search("old_pids", entry["pid"])), is_same_process
        )

    def with_parent(entry: Column) -> Column:
        parent = F.get("processes", _binary_search("pids", entry["ppid"]))
        return F.struct(
            entry.alias("process"), _normalize_name(parent["name"]).alias("parent_name")
        )

    process = F.col("process")
    command = truncate_command(mask_secrets(F.concat_ws(" ", process["cmdline"])))
    new_processes = F.transform(F.filter("processes", is_new), with_parent)
    return (
        current.join(_prevent_broadcast(previous), "poll_id")
        .select("poll_id", "host", "ts", F.inline(new_processes))
        .withColumns({"name": _normalize_name(process["name"]), "cmdline": command})
        .select(
            "poll_id",
            "process.pid",
            "host",
            "ts",
            "process.ppid",
            "name",
            "parent_name",
            _normalize_name(process["exe"]).alias("exe"),
            "cmdline",
            F.coalesce(null_if_empty("cmdline"), "name").alias("target"),
            or_default(null_if_empty(process["username"]), SYSTEM_ACCOUNT).alias(
                "actor"
            ),
        )
    )


def build_process_lineages(polls: DataFrame) -> DataFrame:
    """Return each process with its ancestor chain within its snapshot. No shuffle is needed."""

    def to_lineage_struct(chain: Column) -> Column:
        return F.struct(
            F.get("pids", chain[0]).alias("pid"),
            (F.array_size(chain) - 1).alias("depth"),
            F.get("pids", F.element_at(chain, -1)).alias("root_pid"),
            F.transform(F.reverse(chain), lambda index: F.get("names", index)).alias(
                "lineage"
            ),
        )

    snapshots = _build_process_snapshots(polls, "ppid", "name")
    with_names = compute_once(
        snapshots, "names", F.transform("processes.name", _normalize_name)
    )
    lineages = with_names.select(
        "poll_id", "host", F.inline(F.transform(_ancestor_chains(), to_lineage_struct))
    )
    return lineages.select("poll_id", "pid", "host", "depth", "root_pid", "lineage")


def _ancestor_chains() -> Column:
    """Build an array for each process in a snapshot: its own index, then its ancestors' indices.

    Uses pointer jumping: each iteration appends the chain of a chain's last element, doubling the
    depth covered. Deduplication terminates cycles. Remaining iterations are no-ops once every
    chain is shallower than the depth covered.
    """

    def init_chain(ppid: Column, index: Column) -> Column:
        return F.array(index, F.coalesce(_binary_search("pids", ppid), index))

    def double_chains(chains: Column, iteration: Column) -> Column:
        def extend_chain(chain: Column) -> Column:
            return F.array_distinct(F.concat(chain, chains[F.element_at(chain, -1)]))

        can_extend = F.array_max(F.transform(chains, F.array_size)) > F.pow(
            F.lit(2), iteration
        )
        return F.when(can_extend, F.transform(chains, extend_chain)).otherwise(chains)

    iterations = F.sequence(F.lit(0), F.ceil(F.log2(F.array_size("pids") + 1)))
    initial_chains = F.transform("processes.ppid", init_chain).cast("array<array<int>>")
    return F.aggregate(iterations, initial_chains, double_chains)


def _binary_search(sorted_array: str, value: Column) -> Column:
    """Return the zero-based index of a value in an ascending array, or null if not found."""

    def advance_index(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate) <= value, candidate).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.array_size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.aggregate(
        bits,
        F.lit(0),
        advance_index,
        lambda index: F.when(F.get(sorted_array, index) == value, index),
    )


def attribute_connections(polls: DataFrame) -> DataFrame:
    """Return established connections with process names from an as-of join to host snapshots."""
    is_network = F.col("collector") == "network"
    timeline = polls.filter(F.col("collector").isin("process", "network"))
    links = (
        with_preceding_aggregates(
            timeline.select("poll_id", "host", "polled_at", "collector"),
            ["host"],
            ["polled_at", is_network, "poll_id"],
            maxima={"snapshot": F.when(~is_network, F.struct("polled_at", "poll_id"))},
        )
        .filter(is_network)
        .select("poll_id", F.col("snapshot.poll_id").alias("snapshot_id"))
    )
    owners = _build_process_snapshots(polls, "name").selectExpr(
        "poll_id AS snapshot_id", "pids", "processes.name AS names"
    )
    network_polls = _prevent_broadcast(
        _filter_by_collector(polls, "network", "connections")
    )

    def format_endpoint(side: str) -> Column:
        return F.concat(
            f"entry.{side}_ip", F.lit(":"), F.col(f"entry.{side}_port").cast("string")
        )

    def with_owner(entry: Column, index: Column) -> Column:
        owner = F.get("names", _binary_search("pids", entry["pid"]))
        return F.struct(
            index.alias("index"), entry.alias("entry"), owner.alias("owner")
        )

    join_keys = ["snapshot_id"]
    return (
        join_salted(
            network_polls.join(links, "poll_id"),
            owners,
            join_keys,
            estimate_key_counts(links, join_keys),
        )
        .select(
            "poll_id", "host", "ts", F.inline(F.transform("connections", with_owner))
        )
        .filter(
            (F.col("entry.status") == "ESTABLISHED")
            & format_endpoint("remote").isNotNull()
        )
        .select(
            "poll_id",
            (F.col("index") + 1).alias("item_no"),
            "host",
            "ts",
            "entry.pid",
            or_default("owner", UNKNOWN_PROCESS).alias("process_name"),
            or_default(format_endpoint("local"), UNBOUND_ADDRESS).alias("laddr"),
            "entry.remote_ip",
            "entry.remote_port",
            format_endpoint("remote").alias("target"),
        )
    )


def audit_autoruns(polls: DataFrame) -> DataFrame:
    """Return all autorun entries, flagging those that are suspicious or new since the last poll."""

    def normalize_entry(entry: Column) -> Column:
        location = [or_default(entry[part], "") for part in ("hive", "subkey", "name")]
        return F.struct(
            F.concat_ws("\\", *location).alias("target"),
            or_default(entry["command"], "").alias("command"),
        )

    def flag_if_new(entry: Column, index: Column) -> Column:
        is_new = (
            F.isnotnull("old_autoruns") & _binary_search("old_autoruns", entry).isNull()
        )
        return F.struct(
            index.alias("index"), entry.alias("entry"), is_new.alias("is_new")
        )

    entries = F.coalesce(F.transform("autoruns", normalize_entry), F.array())
    current = _filter_by_collector(polls, "autorun", "autoruns").withColumn(
        "autoruns", entries
    )
    sorted_autoruns = current.select(
        "poll_id", F.sort_array("autoruns").alias("old_autoruns")
    )
    joined = current.join(
        _prevent_broadcast(_get_previous_polls(current, sorted_autoruns)),
        "poll_id",
        "left",
    )
    return joined.select("*", F.inline(F.transform("autoruns", flag_if_new))).select(
        "poll_id",
        (F.col("index") + 1).alias("item_no"),
        "host",
        "ts",
        "entry.*",
        contains_any(F.col("entry.command"), SUSPICIOUS_AUTORUN_WORDS).alias(
            "is_suspicious"
        ),
        "is_new",
    )
