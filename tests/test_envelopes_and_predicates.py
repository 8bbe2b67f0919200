"""Service-shaped envelopes and single predicates on the sf0.01 tables."""

from __future__ import annotations

import os
from postsift.operators import flatten, predicates, rules as rules_op
from postsift.operators.match import match_rules
from postsift.sources import tables

RUN = "2026-12-01T00:00:00Z"


def test_single_predicates_agree_with_the_matcher(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    posts = tables.posts(spark, folder)
    rule = rules_op.single_rule(spark, "(@Brightwave OR @Kestrel) lang:en -is:retweet -holidays")
    via_rules = {r.id for r in match_rules(rule, posts).select("id").collect()}
    via_predicates = {
        r.id
        for r in predicates.match_boolean(
            posts, [["@brightwave", "@kestrel"], ["lang:en"]], ["is:retweet", "holidays"]
        ).select("id").collect()
    }
    assert via_rules == via_predicates
    mention = {r.id for r in predicates.match_mention(posts, "Brightwave").select("id").collect()}
    not_rt = {r.id for r in predicates.match_retweet(posts, False).select("id").collect()}
    flagship_rule = rules_op.single_rule(spark, "@Brightwave -is:retweet")
    assert {r.id for r in match_rules(flagship_rule, posts).select("id").collect()} == mention & not_rt
    assert predicates.match_lang(posts, "fr").count() == posts.where("lang = 'fr'").count()
    assert predicates.match_keyword(posts, "Outage").count() > 0
