"""Link host and sender campaign analysis. These operators take raw emails because cleaning removes links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING, SAFE
from mailscope.functions.links import extract_links, link_host
from mailscope.operators.components import connected_components
from mailscope.operators.corpus import filter_by_class, with_class_label
from mailscope.operators.skew import salted_lookup
from mailscope.operators.summaries import with_sender_domain
from mailscope.operators.words import explode_with_first_flag, add_message_sentinel
from mailscope.sources.scratch import materialize


def link_hosts(emails: DataFrame) -> DataFrame:
    """Count the links to each host and the emails that contain them, with email counts per class."""
    is_first = F.col("is_first")
    return (
        explode_with_first_flag(
            with_class_label(emails), _extract_hosts(F.col("text")), "host"
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(is_first).alias("n_emails"),
            F.count_if(is_first & (F.col("label") == PHISHING)).alias(
                "phishing_emails"
            ),
            F.count_if(is_first & (F.col("label") == SAFE)).alias("safe_emails"),
        )
    )


def link_campaigns(emails: DataFrame) -> DataFrame:
    """Group phishing sender domains into campaigns: connected components over shared link hosts.

    A domain's node ID is its minimum ``row_id``. Domains that share a host are connected to the one with
    the lowest ID, so a popular host adds one edge per domain rather than one per pair.
    """
    phishing = with_sender_domain(filter_by_class(with_class_label(emails), PHISHING))
    counts = materialize(
        phishing.select(
            "sender_domain",
            "row_id",
            F.explode(add_message_sentinel(_extract_hosts(F.col("text")))).alias(
                "host"
            ),
        )
        .groupBy("sender_domain", "host")
        .agg(F.min("row_id").alias("node"), F.count("*").alias("n")),
        "domain-hosts",
    )
    domains = counts.filter(F.col("host").isNull()).drop("host")
    domain_hosts = counts.filter(F.col("host").isNotNull()).select(
        "sender_domain", "host"
    )
    host_nodes = materialize(
        salted_lookup(domain_hosts, domains, ["sender_domain"], "host").select(
            "host", "node"
        ),
        "host-uses",
    )
    min_nodes = host_nodes.groupBy("host").agg(F.min("node").alias("first_user"))
    components = connected_components(
        salted_lookup(host_nodes, min_nodes, ["host"], "node").select(
            "node", "first_user"
        )
    )

    members = domains.join(components, "node", "left").withColumn(
        "campaign_id", F.coalesce("root", "node")
    )
    campaign_sizes = members.groupBy("campaign_id").agg(
        F.count("*").alias("n_domains"), F.sum("n").alias("n_emails")
    )
    return salted_lookup(members, campaign_sizes, ["campaign_id"], "node").select(
        "sender_domain", "campaign_id", "n_domains", "n_emails"
    )


def _extract_hosts(text: Column) -> Column:
    return F.array_remove(F.transform(extract_links(text), link_host), "")
