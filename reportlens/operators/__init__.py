"""Table operators: dictionary, matching, tagging, tables, prevalence, layers, crawl audits."""
