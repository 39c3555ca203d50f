SELECT * EXCLUDE (retrieved_count, topics, topics_found, topic_coverage) FROM {{answer_metrics}}
