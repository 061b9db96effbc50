"""DataFrame-to-DataFrame operators: cleaning, features, rules, scores, reports."""
