SELECT
    event_type AS `a.event_type`,
    event_result AS `a.event_result`,
    event_extra_info2 AS `a.event_extra_info2`,
    businesspartnernumber AS `a.businesspartnernumber`,
    contractaccount AS `a.contractaccount`,
    equipmentnumber AS `a.equipmentnumber`
FROM alerts_audit
