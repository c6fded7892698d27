"""The toll-road domain: validation rules, statistics and the two joins."""
