SELECT DISTINCT Catcode, coalesce(starts_with(Catcode, 'Z5'), false) AS is_party,
       coalesce(Catcode IN ({do_not_aggregate}), false) AS do_not_aggregate
FROM catcodes
