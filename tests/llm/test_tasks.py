from uuid import uuid4

from offerpath.llm import tasks


def test_step_cache_reuses_value_until_step_changes():
    load, step_id = tasks.step_cache(object), uuid4()
    tasks._enter_step(step_id)
    cached_value = load()
    tasks._enter_step(step_id)
    assert load() is cached_value
    tasks._enter_step(uuid4())
    assert load() is not cached_value
