WITH {{operators/validated_delivery}}
SELECT line_no, event_id, validation_errors FROM validated_events
