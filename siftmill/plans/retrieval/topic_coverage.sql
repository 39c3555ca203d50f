SELECT answer_id, topics, topics_found, topic_coverage FROM {{answer_metrics}}
