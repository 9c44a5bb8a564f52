WITH {{operators/posted_elements}}
SELECT batch_id, element_index, errors FROM checked_elements
