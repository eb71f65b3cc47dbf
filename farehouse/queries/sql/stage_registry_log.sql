SELECT *,
    concat_ws(',',
        IF(card = 'SIN-TARJETA', 'llave_centinela', NULL),
        IF(regexp_full_match(card, 'SIN-TARJETA|TC-\d{8}'), NULL, 'llave_formato_no_tm'),
        IF(op IS NULL, 'operacion_desconocida', NULL),
        IF(seq IS NULL, 'secuencia_invalida', NULL)
    ) AS reject_rules
FROM typed_registry_log
