"""One stored video and three synthetic crawls, small enough to trace through every job by hand."""

from tests import build


def tables() -> dict[str, list[dict]]:
    """Return the input rows, keyed by table name.

    Crawl 1 is valid. Crawl 2 has a comment on a video that only crawl 1 loads. Crawl 3 has two faults.
    """
    uploads = {1: ["stored", "new"], 2: ["new"], 3: ["spoilt"]}
    video_items = {
        1: [
            build.video_item("stored", tags=["Added"], viewCount=50),
            build.video_item("new", viewCount=9),
        ],
        3: [build.video_item("spoilt", tags=["t" * 256])],
    }
    comment_responses = {
        1: (
            "stored",
            [
                build.comment_item("edited", "terrible"),
                build.comment_item("fresh", "great"),
            ],
        ),
        2: ("new", [build.comment_item("early")]),
        3: ("spoilt", '{"items": [{"id": "cut o'),
    }
    return {
        "channels": [build.channel("A", "Alpha")],
        "videos": [build.video("stored", views=10, avg_sentiment=0.25)],
        "video_comments": [
            build.comment("edited", "stored", "good", 0.5, "Positive"),
            build.comment("waiting", "stored", "bad", label="Neutral"),
        ],
        "video_tags": build.tag_rows(stored=["dropped"]),
        "sentiment_lexicon": build.LEXICON_ROWS,
        "channel_pages": [
            build.page(crawl, [build.channel_item("A", f"Name {crawl}")], crawl)
            for crawl in uploads
        ],
        "upload_pages": [
            build.page(
                crawl,
                [*map(build.upload_item, video_ids)],
                crawl,
                playlist_id="uploads-A",
                page_no=1,
            )
            for crawl, video_ids in uploads.items()
        ],
        "video_pages": [
            build.page(crawl, items, crawl, channel_id="A")
            for crawl, items in video_items.items()
        ],
        "comment_pages": [
            build.page(crawl, body, crawl, video_id=video_id, page_no=1)
            for crawl, (video_id, body) in comment_responses.items()
        ],
    }
