"""Reusable DataFrame steps: file versions, cleaning, lookups, copies, pricing rules, series."""
