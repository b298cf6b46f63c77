"""Column expressions: tokenizing post texts and time arithmetic and formats."""

from trendlines.functions.text import (
    hashtag_key, hashtags_of, is_hashtag, is_mention, mention_key, mentions_of,
    split_tokens, strip_text,
)
from trendlines.functions.timefmt import (
    banner_time, clock_time, epoch_micros, floor_to, from_micros,
    parse_clock_time, parse_feed_date,
)

__all__ = [
    "banner_time", "clock_time", "epoch_micros", "floor_to", "from_micros",
    "hashtag_key", "hashtags_of", "is_hashtag", "is_mention", "mention_key",
    "mentions_of", "parse_clock_time", "parse_feed_date", "split_tokens",
    "strip_text",
]
