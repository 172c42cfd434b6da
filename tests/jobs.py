"""Find a job of the library by name, for tests that run every job."""

from tickstream.plans import feeds, headlines, news, posts, prices, quotes, steps, studies, topics
from tickstream.streaming import feeds as streams

MODULES = (quotes, news, posts, feeds, topics, prices, headlines, steps, studies, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None
