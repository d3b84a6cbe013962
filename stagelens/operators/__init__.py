"""DataFrame operators: event decoding, attempt resolution, stage profiles, rules, joins and checks."""
