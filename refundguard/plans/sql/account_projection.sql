-- Vendor key, the two categories and the five numeric account fields.
SELECT company_id AS COMPANY_ID, company_type AS COMPANY_TYPE,
       member_segment_atv AS MEMBER_SEGMENT_ATV, months_age AS MONTHS_AGE,
       no_of_employees AS NO_OF_EMPLOYEES, gpv_2years AS GPV_2YEARS,
       projects_2years AS PROJECTS_2YEARS, payments_not_manual AS PAYMENTS_NOT_MANUAL
FROM vendor_accounts
