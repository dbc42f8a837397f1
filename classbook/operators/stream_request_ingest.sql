-- The continuous parse ends equal to the batch parse of the whole log.
{{include:parse_api_requests}}
